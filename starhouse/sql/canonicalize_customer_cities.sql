-- Customer cities corrected from the customer alias list on the untrimmed lower-case key.
WITH a AS (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'customer' GROUP BY alias)
SELECT c.customer_id, coalesce(a.city, trim(c.customer_city, ' ')) AS customer_city
FROM customers c LEFT JOIN a ON lower(c.customer_city) = a.alias
