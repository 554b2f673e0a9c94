-- One row per distinct five-column feed value, over all dates.
SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
