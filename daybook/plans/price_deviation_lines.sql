-- Distinct feed prices that differ from the product's rounded list price.
WITH l AS (
  SELECT DISTINCT order_id, product_id, unit_price FROM order_lines
  WHERE unit_price IS NOT NULL AND NOT isnan(unit_price)
), p AS (
  SELECT product_id, round(CAST(unit_price AS DOUBLE), 2) AS list_price FROM products WHERE unit_price IS NOT NULL
)
SELECT l.order_id, l.product_id, l.unit_price, p.list_price, round(l.unit_price, 2) - p.list_price AS deviation
FROM l JOIN p USING (product_id)
WHERE round(l.unit_price, 2) <> p.list_price
