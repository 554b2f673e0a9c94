-- Per extract date: orders known so far, unshipped ones, and unshipped ones past due.
WITH dates AS (SELECT DISTINCT execution_date AS x FROM order_snapshots),
day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, execution_date
                                 ORDER BY extracted_at, required_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
    FROM order_snapshots) WHERE rn = 1
),
state AS (
  SELECT x, order_id, arg_max(shipped_date, execution_date) AS shipped_date,
         arg_max(required_date, execution_date) AS required_date,
         bool_or(execution_date = (SELECT 1)) AS dummy
  FROM dates JOIN day ON day.execution_date <= x GROUP BY x, order_id
)
SELECT x AS execution_date, count(*) AS orders,
       count(*) FILTER (WHERE shipped_date IS NULL) AS open_orders,
       count(*) FILTER (WHERE shipped_date IS NULL AND required_date < x) AS overdue_orders
FROM state GROUP BY x
