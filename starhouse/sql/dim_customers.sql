-- Customer dimension keyed in customer_id order (ties by the other columns).
WITH sc AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
         coalesce(a.city, trim(c.customer_city, ' ')) AS customer_city, trim(t.state_name, ' ') AS customer_state
  FROM customers c JOIN states t ON c.customer_state = t.state_code
  LEFT JOIN (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'customer' GROUP BY alias) a
         ON lower(c.customer_city) = a.alias),
ss AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, coalesce(a.city, trim(s.seller_city, ' ')) AS seller_city,
         t.state_name AS seller_state
  FROM sellers s JOIN states t ON s.seller_state = t.state_code
  LEFT JOIN (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'seller' GROUP BY alias) a
         ON lower(trim(s.seller_city, ' ')) = a.alias),
sp AS (
  SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS product_category_name
  FROM products),
geo AS (
  SELECT geolocation_zip_code_prefix AS zip, round(avg(geolocation_lat::DOUBLE), 16) AS lat,
         round(avg(geolocation_lng::DOUBLE), 16) AS lng
  FROM geolocation GROUP BY geolocation_zip_code_prefix)
, dc AS (SELECT sc.customer_id, sc.customer_unique_id, sc.customer_city, sc.customer_state,
                coalesce(g.lat, 0)::DECIMAL(20,16) AS customer_city_lat, coalesce(g.lng, 0)::DECIMAL(20,16) AS customer_city_lng
         FROM sc LEFT JOIN geo g ON sc.customer_zip_code_prefix = g.zip)
, dcust AS (SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, customer_unique_id NULLS LAST,
                   customer_city NULLS LAST, customer_state NULLS LAST, customer_city_lat NULLS LAST,
                   customer_city_lng NULLS LAST) AS BIGINT) AS customer_key, * FROM dc)
, ds AS (SELECT ss.seller_id, ss.seller_city, ss.seller_state,
                coalesce(g.lat, 0)::DECIMAL(20,16) AS seller_city_lat, coalesce(g.lng, 0)::DECIMAL(20,16) AS seller_city_lng
         FROM ss LEFT JOIN geo g ON ss.seller_zip_code_prefix = g.zip)
, dsell AS (SELECT CAST(row_number() OVER (ORDER BY seller_id NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST,
                   seller_city_lat NULLS LAST, seller_city_lng NULLS LAST) AS BIGINT) AS seller_key, * FROM ds)
SELECT * FROM dcust
