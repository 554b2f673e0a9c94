-- Every delivered order line; NaN is stored as a missing value.
SELECT order_id, product_id, CASE WHEN NOT isnan(unit_price) THEN unit_price END AS unit_price,
       CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
       CASE WHEN NOT isnan(discount) THEN discount END AS discount, execution_date
FROM order_lines
