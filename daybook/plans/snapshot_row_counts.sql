-- Rows of each source table.
SELECT 'categories' AS table_name, count(*) AS row_count FROM categories
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'shippers', count(*) FROM shippers
UNION ALL SELECT 'suppliers', count(*) FROM suppliers
