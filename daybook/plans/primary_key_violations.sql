-- Null or repeated keys of every keyed table.
SELECT 'categories' AS table_name, CAST(category_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM categories GROUP BY category_id HAVING count(*) > 1 OR category_id IS NULL
UNION ALL SELECT 'shippers', CAST(shipper_id AS VARCHAR), count(*) FROM shippers
GROUP BY shipper_id HAVING count(*) > 1 OR shipper_id IS NULL
UNION ALL SELECT 'suppliers', CAST(supplier_id AS VARCHAR), count(*) FROM suppliers
GROUP BY supplier_id HAVING count(*) > 1 OR supplier_id IS NULL
UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), count(*) FROM employees
GROUP BY employee_id HAVING count(*) > 1 OR employee_id IS NULL
UNION ALL SELECT 'products', CAST(product_id AS VARCHAR), count(*) FROM products
GROUP BY product_id HAVING count(*) > 1 OR product_id IS NULL
UNION ALL SELECT 'customers', customer_id, count(*) FROM customers
GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL SELECT 'order_snapshots',
  CASE WHEN execution_date IS NULL OR order_id IS NULL THEN NULL
       ELSE strftime(execution_date, '%Y-%m-%d') || '|' || CAST(order_id AS VARCHAR) END, count(*)
FROM order_snapshots GROUP BY execution_date, order_id
HAVING count(*) > 1 OR execution_date IS NULL OR order_id IS NULL
