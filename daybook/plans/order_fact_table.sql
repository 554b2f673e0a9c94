-- The wide sales fact table: one row per sales line with order, customer and product attributes.
WITH current AS (
  SELECT order_id, customer_id, employee_id, order_date, ship_via FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, employee_id NULLS FIRST, order_date NULLS FIRST, ship_via NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
)
SELECT s.order_id, s.product_id, s.unit_price, s.quantity, s.discount,
       c.customer_id, c.employee_id, c.ship_via, c.order_date,
       cu.company_name, p.category_id, p.supplier_id, s.amount
FROM sales s JOIN current c USING (order_id)
LEFT JOIN customers cu ON cu.customer_id = c.customer_id
LEFT JOIN products p ON p.product_id = s.product_id
