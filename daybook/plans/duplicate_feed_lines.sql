-- Feed values delivered more than once, with copies and dates.
SELECT order_id, product_id, unit_price, quantity, discount, count(*) AS copies,
       count(DISTINCT execution_date) AS dates, min(execution_date) AS first_date,
       max(execution_date) AS last_date
FROM order_lines GROUP BY ALL HAVING count(*) > 1
