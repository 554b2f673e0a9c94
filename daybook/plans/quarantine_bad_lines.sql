-- Feed rows that would fail a warehouse load, with the first reason that applies.
WITH f AS (SELECT order_id, min(execution_date) AS first_extract FROM order_snapshots GROUP BY order_id),
r AS (
  SELECT l.*,
    CASE
      WHEN NOT ((l.unit_price IS NULL OR isnan(l.unit_price) OR TRY_CAST(CAST(l.unit_price AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL)
            AND (l.quantity IS NULL OR isnan(l.quantity) OR TRY_CAST(round(l.quantity) AS INTEGER) IS NOT NULL)
            AND (l.discount IS NULL OR isnan(l.discount) OR TRY_CAST(CAST(l.discount AS VARCHAR) AS DECIMAL(4,2)) IS NOT NULL))
        THEN 'overflow'
      WHEN l.order_id IS NOT NULL AND f.first_extract IS NULL THEN 'unknown_order'
      WHEN f.first_extract > l.execution_date THEN 'early_line'
    END AS reason
  FROM order_lines l LEFT JOIN f ON l.order_id = f.order_id
)
SELECT order_id, product_id, unit_price, quantity, discount, execution_date, reason FROM r WHERE reason IS NOT NULL
