-- Order extracts left after pruning those before 2024-03-01.
WITH old AS (
  SELECT *, rank() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at) AS place
  FROM order_snapshots WHERE execution_date < DATE '2024-03-01'
)
SELECT * FROM order_snapshots WHERE execution_date >= DATE '2024-03-01'
UNION ALL
SELECT * EXCLUDE (place) FROM old WHERE place = 1
