-- Orders whose customer id matches no customer exactly, matched ignoring case and outer spaces.
WITH current AS (
  SELECT order_id, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), norm AS (
  SELECT upper(trim(customer_id)) AS k, CASE WHEN count(*) = 1 THEN min(customer_id) END AS matched
  FROM customers GROUP BY upper(trim(customer_id))
)
SELECT c.order_id, c.customer_id, n.matched AS matched_customer_id
FROM current c LEFT JOIN norm n ON n.k = upper(trim(c.customer_id))
WHERE c.customer_id IS NOT NULL AND c.customer_id NOT IN (SELECT customer_id FROM customers)
