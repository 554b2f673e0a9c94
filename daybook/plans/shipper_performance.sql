-- Orders, shipments, days to ship, late shipments and freight per shipper.
WITH current AS (
  SELECT order_id, order_date, required_date, shipped_date, ship_via, freight FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, order_date NULLS FIRST, required_date NULLS FIRST, shipped_date NULLS FIRST, ship_via NULLS FIRST, freight NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
)
SELECT c.ship_via, max(s.company_name) AS company_name, count(*) AS orders,
       count(c.shipped_date) AS shipped_orders,
       avg(CAST(c.shipped_date - c.order_date AS DOUBLE)) AS avg_days_to_ship,
       count(*) FILTER (WHERE c.shipped_date > c.required_date) AS late_orders,
       sum(CAST(c.freight AS DOUBLE)) AS total_freight
FROM current c LEFT JOIN shippers s ON c.ship_via = s.shipper_id
GROUP BY c.ship_via
