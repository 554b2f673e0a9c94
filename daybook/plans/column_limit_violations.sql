-- Rows breaking the source column rules, per table, column and rule.
WITH rules AS (
  SELECT 'categories' AS table_name, 'category_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE category_name IS NULL) AS violations FROM categories
  UNION ALL SELECT 'categories', 'category_name', 'max_length', count(*) FILTER (WHERE length(category_name) > 15) FROM categories
  UNION ALL SELECT 'customers', 'company_name', 'not_null', count(*) FILTER (WHERE company_name IS NULL) FROM customers
  UNION ALL SELECT 'suppliers', 'company_name', 'not_null', count(*) FILTER (WHERE company_name IS NULL) FROM suppliers
  UNION ALL SELECT 'products', 'product_name', 'not_null', count(*) FILTER (WHERE product_name IS NULL) FROM products
  UNION ALL SELECT 'employees', 'last_name', 'not_null', count(*) FILTER (WHERE last_name IS NULL) FROM employees
  UNION ALL SELECT 'employees', 'first_name', 'not_null', count(*) FILTER (WHERE first_name IS NULL) FROM employees
  UNION ALL SELECT 'employees', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 20) FROM employees
  UNION ALL SELECT 'employees', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 10) FROM employees
  UNION ALL SELECT 'employees', 'title', 'max_length', count(*) FILTER (WHERE length(title) > 30) FROM employees
  UNION ALL SELECT 'products', 'product_name', 'max_length', count(*) FILTER (WHERE length(product_name) > 40) FROM products
  UNION ALL SELECT 'products', 'quantity_per_unit', 'max_length', count(*) FILTER (WHERE length(quantity_per_unit) > 20) FROM products
  UNION ALL SELECT 'order_snapshots', 'customer_id', 'max_length', count(*) FILTER (WHERE length(customer_id) > 50) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_name', 'max_length', count(*) FILTER (WHERE length(ship_name) > 40) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_address', 'max_length', count(*) FILTER (WHERE length(ship_address) > 60) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_city', 'max_length', count(*) FILTER (WHERE length(ship_city) > 15) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_region', 'max_length', count(*) FILTER (WHERE length(ship_region) > 15) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_country', 'max_length', count(*) FILTER (WHERE length(ship_country) > 15) FROM order_snapshots
  UNION ALL SELECT 'order_snapshots', 'ship_postal_code', 'max_length', count(*) FILTER (WHERE length(ship_postal_code) > 10) FROM order_snapshots
  UNION ALL SELECT 'order_lines', 'unit_price', 'overflow', count(*) FILTER (WHERE NOT isnan(unit_price) AND TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'discount', 'overflow', count(*) FILTER (WHERE NOT isnan(discount) AND TRY_CAST(CAST(discount AS VARCHAR) AS DECIMAL(4,2)) IS NULL) FROM order_lines
  UNION ALL SELECT 'order_lines', 'quantity', 'overflow', count(*) FILTER (WHERE NOT isnan(quantity) AND TRY_CAST(round(quantity) AS INTEGER) IS NULL) FROM order_lines
  UNION ALL SELECT 'customers', 'company_name', 'max_length', count(*) FILTER (WHERE length(company_name) > 40) FROM customers
  UNION ALL SELECT 'customers', 'contact_name', 'max_length', count(*) FILTER (WHERE length(contact_name) > 30) FROM customers
  UNION ALL SELECT 'customers', 'contact_title', 'max_length', count(*) FILTER (WHERE length(contact_title) > 30) FROM customers
  UNION ALL SELECT 'customers', 'address', 'max_length', count(*) FILTER (WHERE length(address) > 60) FROM customers
  UNION ALL SELECT 'customers', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 15) FROM customers
  UNION ALL SELECT 'customers', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 15) FROM customers
  UNION ALL SELECT 'customers', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 15) FROM customers
  UNION ALL SELECT 'customers', 'postal_code', 'max_length', count(*) FILTER (WHERE length(postal_code) > 10) FROM customers
  UNION ALL SELECT 'customers', 'phone', 'max_length', count(*) FILTER (WHERE length(phone) > 24) FROM customers
  UNION ALL SELECT 'customers', 'fax', 'max_length', count(*) FILTER (WHERE length(fax) > 24) FROM customers
  UNION ALL SELECT 'suppliers', 'company_name', 'max_length', count(*) FILTER (WHERE length(company_name) > 40) FROM suppliers
  UNION ALL SELECT 'suppliers', 'contact_name', 'max_length', count(*) FILTER (WHERE length(contact_name) > 30) FROM suppliers
  UNION ALL SELECT 'suppliers', 'contact_title', 'max_length', count(*) FILTER (WHERE length(contact_title) > 30) FROM suppliers
  UNION ALL SELECT 'suppliers', 'address', 'max_length', count(*) FILTER (WHERE length(address) > 60) FROM suppliers
  UNION ALL SELECT 'suppliers', 'city', 'max_length', count(*) FILTER (WHERE length(city) > 15) FROM suppliers
  UNION ALL SELECT 'suppliers', 'region', 'max_length', count(*) FILTER (WHERE length(region) > 15) FROM suppliers
  UNION ALL SELECT 'suppliers', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 15) FROM suppliers
  UNION ALL SELECT 'suppliers', 'postal_code', 'max_length', count(*) FILTER (WHERE length(postal_code) > 10) FROM suppliers
  UNION ALL SELECT 'suppliers', 'phone', 'max_length', count(*) FILTER (WHERE length(phone) > 24) FROM suppliers
  UNION ALL SELECT 'suppliers', 'fax', 'max_length', count(*) FILTER (WHERE length(fax) > 24) FROM suppliers
)
SELECT * FROM rules WHERE violations > 0
