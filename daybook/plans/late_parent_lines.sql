-- Feed lines delivered before their order's first extract.
WITH f AS (SELECT order_id, min(execution_date) AS first_extract FROM order_snapshots GROUP BY order_id)
SELECT l.order_id, l.execution_date AS line_date, f.first_extract,
       CAST(f.first_extract - l.execution_date AS INTEGER) AS days_early, count(*) AS lines
FROM order_lines l JOIN f USING (order_id)
WHERE f.first_extract > l.execution_date
GROUP BY l.order_id, l.execution_date, f.first_extract
