-- Orders in the warehouse after the daily runs of every extract date up to the last one.
WITH ok_order_dates AS (
  SELECT execution_date FROM order_snapshots
  GROUP BY execution_date
  HAVING count(*) FILTER (WHERE order_id IS NULL OR length(customer_id) > 50) = 0
)
SELECT count(DISTINCT order_id) AS total_orders
FROM order_snapshots JOIN ok_order_dates USING (execution_date)
