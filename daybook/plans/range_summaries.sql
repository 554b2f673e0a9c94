-- Per completed extract date: orders and stored lines in the warehouse right after its run.
WITH params AS (
  SELECT max(execution_date) AS d FROM order_snapshots
), ok_order_dates AS (
  SELECT execution_date
  FROM order_snapshots, params
  WHERE execution_date <= d
  GROUP BY execution_date
  HAVING count(*) FILTER (WHERE order_id IS NULL OR length(customer_id) > 50) = 0
), passing AS (
  SELECT s.* FROM order_snapshots s JOIN ok_order_dates USING (execution_date)
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY execution_date DESC, extracted_at,
               customer_id NULLS FIRST, order_date NULLS FIRST, shipped_date NULLS FIRST) AS rn
  FROM passing
), wh_orders AS (
  SELECT CAST(order_id AS BIGINT) AS order_id, customer_id, order_date, shipped_date FROM ranked WHERE rn = 1
), first_seen AS (
  SELECT order_id, min(execution_date) AS first_date FROM passing GROUP BY order_id
), conv AS (
  SELECT execution_date, order_id, product_id,
         TRY_CAST(CAST(CASE WHEN isnan(unit_price) THEN NULL ELSE unit_price END AS VARCHAR) AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(round(CASE WHEN isnan(quantity) THEN NULL ELSE quantity END) AS INTEGER) AS quantity,
         TRY_CAST(CAST(CASE WHEN isnan(discount) THEN NULL ELSE discount END AS VARCHAR) AS DECIMAL(4,2)) AS discount,
         (unit_price IS NULL OR isnan(unit_price)
            OR TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL)
         AND (quantity IS NULL OR isnan(quantity) OR TRY_CAST(round(quantity) AS INTEGER) IS NOT NULL)
         AND (discount IS NULL OR isnan(discount)
            OR TRY_CAST(CAST(discount AS VARCHAR) AS DECIMAL(4,2)) IS NOT NULL) AS fits
  FROM order_lines, params
  WHERE execution_date <= d
), flagged AS (
  SELECT c.*, (NOT c.fits) OR (c.order_id IS NOT NULL AND (f.first_date IS NULL OR f.first_date > c.execution_date)) AS bad
  FROM conv c LEFT JOIN first_seen f ON c.order_id = f.order_id
), ok_line_dates AS (
  SELECT execution_date FROM flagged GROUP BY execution_date HAVING count(*) FILTER (WHERE bad) = 0
), completed AS (
  SELECT execution_date FROM ok_order_dates JOIN ok_line_dates USING (execution_date)
  UNION
  SELECT execution_date FROM ok_order_dates
  WHERE execution_date NOT IN (SELECT execution_date FROM order_lines WHERE execution_date IS NOT NULL)
), stored AS (
  SELECT f.* FROM flagged f JOIN completed USING (execution_date)
), new_orders AS (
  SELECT first_date AS d, count(*) AS n FROM first_seen GROUP BY first_date
), new_lines AS (
  SELECT execution_date AS d, count(order_id) AS n FROM stored GROUP BY execution_date
)
SELECT strftime(c.execution_date, '%Y-%m-%d') AS execution_date,
       (SELECT coalesce(sum(n), 0) FROM new_orders WHERE d <= c.execution_date) AS total_orders,
       (SELECT coalesce(sum(n), 0) FROM new_lines WHERE d <= c.execution_date) AS total_order_details
FROM completed c
