-- The feed rows delivered on the last extract date.
SELECT order_id, product_id, unit_price, quantity, discount FROM order_lines
WHERE execution_date = (SELECT max(execution_date) FROM order_snapshots)
