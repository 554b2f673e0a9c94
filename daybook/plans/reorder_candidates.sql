-- Active products below their reorder level, with the shortfall.
SELECT product_id, product_name,
       CAST(reorder_level AS INTEGER) - units_in_stock - units_on_order AS shortfall
FROM products
WHERE discontinued = 0 AND units_in_stock IS NOT NULL AND units_on_order IS NOT NULL
  AND reorder_level IS NOT NULL
  AND CAST(units_in_stock AS INTEGER) + units_on_order < reorder_level
