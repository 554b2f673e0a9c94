-- The ten products with the highest revenue over the sales lines.
WITH sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
), per_product AS (
  SELECT product_id, coalesce(sum(amount), 0.0) AS revenue, count(*) AS lines
  FROM sales WHERE product_id IS NOT NULL GROUP BY product_id
), ranked AS (
  SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id) AS rank FROM per_product
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.product_id, p.product_name, r.revenue, r.lines
FROM ranked r LEFT JOIN products p ON r.product_id = p.product_id
WHERE r.rank <= 10
