-- The customer dimension with tidied name and country and two flags.
SELECT customer_id, trim(company_name) AS company_name, upper(trim(country)) AS country,
       length(company_name) > 40 AS name_too_long,
       customer_id IN (SELECT customer_id FROM order_snapshots WHERE customer_id IS NOT NULL) AS has_orders
FROM customers
