-- Orders, sales lines and revenue per month of order date of the current versions.
WITH current AS (
  SELECT order_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, order_date NULLS FIRST) AS rn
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
SELECT strftime(c.order_date, '%Y-%m') AS month, count(*) AS orders,
       coalesce(sum(p.lines), 0) AS lines, coalesce(sum(p.order_revenue), 0.0) AS revenue
FROM current c LEFT JOIN per_order p USING (order_id)
GROUP BY strftime(c.order_date, '%Y-%m')
