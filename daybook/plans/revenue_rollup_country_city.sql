-- Revenue by ship country and city with country subtotals and a grand total.
WITH current AS (
  SELECT order_id, ship_city, ship_country FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, ship_city NULLS FIRST, ship_country NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
), j AS (
  SELECT upper(trim(c.ship_country)) AS country, c.ship_city AS city, s.amount
  FROM sales s JOIN current c USING (order_id)
)
SELECT 'city' AS level, country, city, count(*) AS lines, sum(amount) AS revenue FROM j GROUP BY country, city
UNION ALL
SELECT 'country', country, NULL, count(*), sum(amount) FROM j GROUP BY country
UNION ALL
SELECT 'total', NULL, NULL, count(*), sum(amount) FROM j
