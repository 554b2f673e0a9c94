-- Rows, distinct orders, new orders and repeated rows per extract date.
WITH f AS (SELECT order_id, min(execution_date) AS first_date FROM order_snapshots GROUP BY order_id),
d AS (SELECT execution_date, count(*) AS n FROM (SELECT DISTINCT * FROM order_snapshots) GROUP BY execution_date)
SELECT s.execution_date, count(*) AS extract_rows, count(DISTINCT s.order_id) AS orders,
       (SELECT count(*) FROM f WHERE f.first_date = s.execution_date) AS new_orders,
       count(*) - max(d.n) AS repeated_rows
FROM order_snapshots s JOIN d USING (execution_date)
GROUP BY s.execution_date
