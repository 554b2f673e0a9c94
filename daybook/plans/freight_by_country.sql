-- Orders and freight per ship country, ignoring case and outer spaces.
WITH current AS (
  SELECT order_id, freight, ship_country FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, freight NULLS FIRST, ship_country NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
)
SELECT upper(trim(ship_country)) AS country, count(*) AS orders,
       coalesce(sum(CAST(freight AS DOUBLE)), 0.0) AS total_freight, avg(CAST(freight AS DOUBLE)) AS avg_freight
FROM current GROUP BY upper(trim(ship_country))
