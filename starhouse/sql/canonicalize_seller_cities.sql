-- Seller cities corrected from the seller alias list on the trimmed lower-case key.
WITH a AS (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'seller' GROUP BY alias)
SELECT s.seller_id, coalesce(a.city, trim(s.seller_city, ' ')) AS seller_city
FROM sellers s LEFT JOIN a ON lower(trim(s.seller_city, ' ')) = a.alias
