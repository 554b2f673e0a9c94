-- The product dimension with category, supplier, list price and status.
SELECT p.product_id, p.product_name, k.category_name, s.company_name AS supplier_name,
       upper(trim(s.country)) AS supplier_country, CAST(p.unit_price AS DOUBLE) AS list_price,
       p.discontinued = 1 AS discontinued
FROM products p LEFT JOIN categories k ON p.category_id = k.category_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
