-- Lines, quantity and revenue per product category and month of order date.
WITH current AS (
  SELECT order_id, order_date FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, order_date NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1
), sales AS (
  SELECT *, CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                 ELSE unit_price * quantity * (1 - discount) END AS amount
  FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount FROM order_lines
        WHERE order_id IN (SELECT order_id FROM order_snapshots))
)
SELECT p.category_id, strftime(c.order_date, '%Y-%m') AS month, max(k.category_name) AS category_name,
       count(*) AS lines,
       sum(CASE WHEN isnan(s.quantity) THEN NULL ELSE s.quantity END) AS quantity,
       sum(s.amount) AS revenue
FROM sales s JOIN current c USING (order_id)
LEFT JOIN products p ON s.product_id = p.product_id
LEFT JOIN categories k ON p.category_id = k.category_id
GROUP BY p.category_id, strftime(c.order_date, '%Y-%m')
