-- Rows, distinct lines, orders, null order ids and gross amount per delivery date.
SELECT execution_date, count(*) AS feed_rows,
       (SELECT count(*) FROM (SELECT DISTINCT order_id, product_id, unit_price, quantity, discount
                              FROM order_lines x WHERE x.execution_date = l.execution_date)) AS distinct_lines,
       count(DISTINCT order_id) AS orders, count(*) FILTER (WHERE order_id IS NULL) AS null_order_rows,
       coalesce(sum(CASE WHEN isnan(unit_price) OR isnan(quantity) OR isnan(discount) THEN NULL
                         ELSE unit_price * quantity * (1 - discount) END), 0.0) AS gross_amount
FROM order_lines l GROUP BY execution_date
