-- Stock given to the open orders, oldest first.
WITH current AS (
  SELECT order_id, order_date, shipped_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, order_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), lines AS (
  SELECT order_id, product_id, CASE WHEN isnan(quantity) THEN NULL ELSE TRY_CAST(round(quantity) AS INTEGER) END AS units
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines)
), demand AS (
  SELECT order_id, product_id, any_value(order_date) AS order_date, sum(units) AS ordered
  FROM lines JOIN current USING (order_id)
  WHERE shipped_date IS NULL AND product_id IS NOT NULL AND units >= 1
  GROUP BY order_id, product_id
), given AS (
  SELECT d.order_id, d.product_id, ordered, least(ordered, greatest(0, coalesce(units_in_stock, 0) - coalesce(
           sum(ordered) OVER (PARTITION BY d.product_id ORDER BY order_date NULLS LAST, order_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS allocated
  FROM demand d LEFT JOIN products p ON p.product_id = d.product_id
)
SELECT order_id, product_id, CAST(ordered AS BIGINT) AS ordered, CAST(allocated AS BIGINT) AS allocated,
       bool_and(allocated = ordered) OVER (PARTITION BY order_id) AS order_complete
FROM given
