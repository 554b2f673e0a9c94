-- Every version of each order across the extracts, with its validity dates.
WITH day AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, execution_date ORDER BY extracted_at, customer_id NULLS FIRST, employee_id NULLS FIRST, order_date NULLS FIRST,
               required_date NULLS FIRST, shipped_date NULLS FIRST, ship_via NULLS FIRST,
               freight NULLS FIRST, ship_name NULLS FIRST, ship_address NULLS FIRST,
               ship_city NULLS FIRST, ship_region NULLS FIRST, ship_postal_code NULLS FIRST,
               ship_country NULLS FIRST) AS rn
    FROM order_snapshots) WHERE rn = 1
), marked AS (
  SELECT *, lag(execution_date) OVER w IS NULL
    OR (customer_id, employee_id, order_date, required_date, shipped_date, ship_via, freight, ship_name,
        ship_address, ship_city, ship_region, ship_postal_code, ship_country)
       IS DISTINCT FROM
       (lag(customer_id) OVER w, lag(employee_id) OVER w, lag(order_date) OVER w, lag(required_date) OVER w,
        lag(shipped_date) OVER w, lag(ship_via) OVER w, lag(freight) OVER w, lag(ship_name) OVER w,
        lag(ship_address) OVER w, lag(ship_city) OVER w, lag(ship_region) OVER w,
        lag(ship_postal_code) OVER w, lag(ship_country) OVER w) AS is_new
  FROM day WINDOW w AS (PARTITION BY order_id ORDER BY execution_date)
), starts AS (
  SELECT *, lead(execution_date) OVER (PARTITION BY order_id ORDER BY execution_date) AS valid_to
  FROM marked WHERE is_new
)
SELECT order_id, execution_date AS valid_from, valid_to, valid_to IS NULL AS is_current,
       customer_id, order_date, shipped_date, ship_via, freight
FROM starts
