-- Orders and revenue per employee, every employee listed.
WITH current AS (
  SELECT order_id, employee_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, employee_id NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
), per_order AS (
  SELECT order_id, count(*) AS lines, coalesce(sum(amount), 0.0) AS order_revenue
  FROM sales GROUP BY order_id
)
SELECT e.employee_id, e.last_name, e.first_name,
       count(c.order_id) AS orders, coalesce(sum(p.order_revenue), 0.0) AS revenue
FROM employees e
LEFT JOIN current c ON c.employee_id = e.employee_id
LEFT JOIN per_order p ON p.order_id = c.order_id
GROUP BY e.employee_id, e.last_name, e.first_name
