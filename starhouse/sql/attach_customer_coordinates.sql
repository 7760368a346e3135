-- Mean position of each customer's ZIP prefix, (0, 0) when unknown.
WITH g AS (SELECT geolocation_zip_code_prefix AS zip,
                  round(avg(geolocation_lat::DOUBLE), 16) AS lat, round(avg(geolocation_lng::DOUBLE), 16) AS lng
           FROM geolocation GROUP BY geolocation_zip_code_prefix)
SELECT c.customer_id, c.customer_zip_code_prefix,
       coalesce(g.lat, 0)::DECIMAL(20,16) AS lat, coalesce(g.lng, 0)::DECIMAL(20,16) AS lng
FROM customers c LEFT JOIN g ON c.customer_zip_code_prefix = g.zip
