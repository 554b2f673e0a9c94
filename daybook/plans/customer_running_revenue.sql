-- Each customer's orders in date order with revenue and running total.
WITH current AS (
  SELECT order_id, customer_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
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
), o AS (
  SELECT c.order_id, c.customer_id, c.order_date, p.order_revenue
  FROM current c JOIN per_order p USING (order_id) WHERE c.customer_id IS NOT NULL
)
SELECT order_id, customer_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_number, order_revenue,
       sum(order_revenue) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_revenue
FROM o
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date NULLS LAST, order_id)
