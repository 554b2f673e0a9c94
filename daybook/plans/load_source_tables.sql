-- Rows of each source table that can be loaded with all references in place, and of those that cannot.
WITH RECURSIVE orders AS (
  SELECT * FROM order_snapshots
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, employee_id NULLS FIRST) = 1
), gone AS (
  SELECT employee_id FROM employees WHERE reports_to NOT IN (SELECT employee_id FROM employees)
  UNION
  SELECT e.employee_id FROM employees e JOIN gone ON e.reports_to = gone.employee_id
), judged_orders AS (
  SELECT order_id,
         coalesce(customer_id NOT IN (SELECT customer_id FROM customers), false)
           OR coalesce(employee_id NOT IN (SELECT employee_id FROM employees), false)
           OR coalesce(ship_via NOT IN (SELECT shipper_id FROM shippers), false) AS missing,
         coalesce(employee_id IN (SELECT employee_id FROM gone), false) AS aside
  FROM orders
), judged AS (
  SELECT 'categories' AS table_name, false AS missing, false AS aside FROM categories
  UNION ALL SELECT 'shippers', false, false FROM shippers
  UNION ALL SELECT 'suppliers', false, false FROM suppliers
  UNION ALL SELECT 'customers', false, false FROM customers
  UNION ALL SELECT 'employees', coalesce(reports_to NOT IN (SELECT employee_id FROM employees), false),
                   employee_id IN (SELECT employee_id FROM gone) FROM employees
  UNION ALL SELECT 'products', coalesce(category_id NOT IN (SELECT category_id FROM categories), false)
                     OR coalesce(supplier_id NOT IN (SELECT supplier_id FROM suppliers), false), false FROM products
  UNION ALL SELECT 'orders', missing, aside FROM judged_orders
  UNION ALL SELECT 'order_lines', l.order_id IS NOT NULL AND o.order_id IS NULL, coalesce(missing OR aside, false)
            FROM order_lines l LEFT JOIN judged_orders o ON l.order_id = o.order_id
)
SELECT table_name, count(*) AS rows_read, count_if(NOT missing AND NOT aside) AS rows_loaded,
       count_if(missing) AS missing_parent, count_if(aside AND NOT missing) AS parent_set_aside
FROM judged GROUP BY table_name
