-- Revenue, orders and sales lines per customer of the current order versions.
WITH current AS (
  SELECT order_id, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
)
SELECT c.customer_id, count(DISTINCT s.order_id) AS orders, count(*) AS lines,
       coalesce(sum(s.amount), 0.0) AS revenue
FROM sales s JOIN current c USING (order_id)
GROUP BY c.customer_id
