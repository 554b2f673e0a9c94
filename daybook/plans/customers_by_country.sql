-- Customers and customers with a region per country, ignoring case and outer spaces.
SELECT upper(trim(country)) AS country, count(*) AS customers, count(region) AS with_region
FROM customers GROUP BY upper(trim(country))
