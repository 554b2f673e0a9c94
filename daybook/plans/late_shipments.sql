-- Orders late as known on 2024-03-31: shipped after, or unshipped past, their required date.
WITH current AS (
  SELECT order_id, customer_id, required_date, shipped_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, required_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
    FROM order_snapshots WHERE execution_date <= DATE '2024-03-31')
  WHERE rn = 1
)
SELECT order_id, customer_id, required_date, shipped_date,
       CAST(coalesce(shipped_date, DATE '2024-03-31') - required_date AS INTEGER) AS days_late
FROM current
WHERE required_date IS NOT NULL
  AND (shipped_date > required_date OR (shipped_date IS NULL AND required_date < DATE '2024-03-31'))
