-- Sellers with state names (code kept) and corrected cities.
WITH a AS (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'seller' GROUP BY alias)
SELECT s.seller_id, s.seller_zip_code_prefix, coalesce(a.city, trim(s.seller_city, ' ')) AS seller_city,
       t.state_name AS seller_state, t.state_code AS seller_state_abbr,
       TIMESTAMP '2024-01-15 00:00:00' AS seller_created_date
FROM sellers s JOIN states t ON s.seller_state = t.state_code
LEFT JOIN a ON lower(trim(s.seller_city, ' ')) = a.alias
