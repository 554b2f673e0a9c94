-- The last extract date's rows, one whole row per order: the earliest extracted.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_id
    ORDER BY extracted_at, customer_id NULLS FIRST, employee_id NULLS FIRST, order_date NULLS FIRST,
             required_date NULLS FIRST, shipped_date NULLS FIRST, ship_via NULLS FIRST,
             freight NULLS FIRST, ship_name NULLS FIRST, ship_address NULLS FIRST,
             ship_city NULLS FIRST, ship_region NULLS FIRST, ship_postal_code NULLS FIRST,
             ship_country NULLS FIRST) AS rn
  FROM order_snapshots
  WHERE execution_date = (SELECT max(execution_date) FROM order_snapshots))
WHERE rn = 1
