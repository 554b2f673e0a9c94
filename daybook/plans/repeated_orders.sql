-- Orders with the same products as the customer's latest such order of the seven days before.
WITH current AS (
  SELECT order_id, customer_id, order_date, upper(regexp_replace(customer_id, '^\s+|\s+$', '', 'g')) AS customer FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY execution_date DESC, extracted_at, customer_id NULLS FIRST, order_date NULLS FIRST) AS rn
    FROM order_snapshots)
  WHERE rn = 1 AND customer_id IS NOT NULL AND order_date IS NOT NULL
), baskets AS (
  SELECT order_id, list_sort(list(DISTINCT coalesce(CAST(product_id AS VARCHAR), 'null'))) AS products,
         list_sort(list(DISTINCT {'p': coalesce(product_id, -1), 'missing': quantity IS NULL, 'q': coalesce(quantity, 0)})) AS amounts
  FROM order_lines GROUP BY order_id
), o AS (SELECT * FROM current JOIN baskets USING (order_id))
SELECT a.order_id, a.customer_id, b.order_id AS earlier_order_id, CAST(a.order_date - b.order_date AS INTEGER) AS days_between,
       a.amounts = b.amounts AS same_quantities
FROM o a JOIN o b ON a.customer = b.customer AND a.products = b.products
  AND (b.order_date, b.order_id) < (a.order_date, a.order_id) AND a.order_date - b.order_date <= 7
QUALIFY row_number() OVER (PARTITION BY a.order_id ORDER BY b.order_date DESC, b.order_id DESC) = 1
