-- Customers with trimmed state names (trimmed code kept) and corrected cities.
WITH a AS (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'customer' GROUP BY alias)
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
       coalesce(a.city, trim(c.customer_city, ' ')) AS customer_city,
       trim(t.state_name, ' ') AS customer_state, trim(t.state_code, ' ') AS customer_state_abbr,
       TIMESTAMP '2024-01-15 00:00:00' AS customer_created_date
FROM customers c JOIN states t ON c.customer_state = t.state_code
LEFT JOIN a ON lower(c.customer_city) = a.alias
