-- Cleaned seller cities that never appear as a geolocation city.
WITH a AS (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'seller' GROUP BY alias),
     s AS (SELECT s.seller_id, coalesce(a.city, trim(s.seller_city, ' ')) AS seller_city
           FROM sellers s JOIN states t ON s.seller_state = t.state_code
           LEFT JOIN a ON lower(trim(s.seller_city, ' ')) = a.alias)
SELECT seller_id, seller_city FROM s
WHERE seller_city IS NOT NULL
  AND seller_city NOT IN (SELECT geolocation_city FROM geolocation WHERE geolocation_city IS NOT NULL)
