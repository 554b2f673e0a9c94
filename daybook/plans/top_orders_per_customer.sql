-- The three highest-revenue orders of each customer.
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
), per_order AS (
  SELECT order_id, count(*) AS lines, coalesce(sum(amount), 0.0) AS order_revenue
  FROM sales GROUP BY order_id
), r AS (
  SELECT c.customer_id, c.order_id, p.order_revenue,
         row_number() OVER (PARTITION BY c.customer_id ORDER BY p.order_revenue DESC, c.order_id) AS rank
  FROM current c JOIN per_order p USING (order_id) WHERE c.customer_id IS NOT NULL
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, order_id, order_revenue FROM r WHERE rank <= 3
