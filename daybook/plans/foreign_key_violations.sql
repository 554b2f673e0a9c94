-- Child values with no parent for every declared reference.
SELECT 'products' AS child_table, 'category_id' AS child_column, CAST(category_id AS VARCHAR) AS missing_value,
       count(*) AS row_count
FROM products WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM categories WHERE category_id IS NOT NULL)
GROUP BY category_id
UNION ALL SELECT 'products', 'supplier_id', CAST(supplier_id AS VARCHAR), count(*)
FROM products WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL)
GROUP BY supplier_id
UNION ALL SELECT 'employees', 'reports_to', CAST(reports_to AS VARCHAR), count(*)
FROM employees WHERE reports_to IS NOT NULL AND reports_to NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
GROUP BY reports_to
UNION ALL SELECT 'order_snapshots', 'customer_id', customer_id, count(*)
FROM order_snapshots WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL SELECT 'order_snapshots', 'employee_id', CAST(employee_id AS VARCHAR), count(*)
FROM order_snapshots WHERE employee_id IS NOT NULL AND employee_id NOT IN (SELECT employee_id FROM employees WHERE employee_id IS NOT NULL)
GROUP BY employee_id
UNION ALL SELECT 'order_snapshots', 'ship_via', CAST(ship_via AS VARCHAR), count(*)
FROM order_snapshots WHERE ship_via IS NOT NULL AND ship_via NOT IN (SELECT shipper_id FROM shippers WHERE shipper_id IS NOT NULL)
GROUP BY ship_via
UNION ALL SELECT 'order_lines', 'order_id', CAST(order_id AS VARCHAR), count(*)
FROM order_lines WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_snapshots WHERE order_id IS NOT NULL)
GROUP BY order_id
