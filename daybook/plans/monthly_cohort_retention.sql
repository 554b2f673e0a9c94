-- Active customers per cohort month and month offset.
WITH current AS (
  SELECT order_id, customer_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), active AS (
  SELECT DISTINCT customer_id, date_trunc('month', order_date) AS m
  FROM current WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(m) AS cohort FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT strftime(k.cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', k.cohort, a.m) AS INTEGER) AS month_offset,
       count(*) AS active_customers, max(z.cohort_size) AS cohort_size
FROM active a JOIN cohorts k USING (customer_id) JOIN sizes z ON z.cohort = k.cohort
GROUP BY k.cohort, a.m
