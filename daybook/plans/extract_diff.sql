-- Orders inserted or updated between the last two extract dates.
WITH ds AS (SELECT DISTINCT execution_date AS d FROM order_snapshots ORDER BY d DESC LIMIT 2),
ab AS (SELECT min(d) AS a, max(d) AS b FROM ds),
sa AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY execution_date DESC, extracted_at,
               customer_id NULLS FIRST, order_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
    FROM order_snapshots WHERE execution_date <= (SELECT a FROM ab))
  WHERE rn = 1),
sb AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY execution_date DESC, extracted_at,
               customer_id NULLS FIRST, order_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
    FROM order_snapshots WHERE execution_date <= (SELECT b FROM ab))
  WHERE rn = 1)
SELECT sb.order_id, CASE WHEN sa.order_id IS NULL THEN 'inserted' ELSE 'updated' END AS change
FROM sb LEFT JOIN sa USING (order_id)
WHERE sa.order_id IS NULL
   OR sb.customer_id IS DISTINCT FROM sa.customer_id
   OR sb.order_date IS DISTINCT FROM sa.order_date
   OR sb.shipped_date IS DISTINCT FROM sa.shipped_date
