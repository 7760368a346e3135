-- One row per ZIP prefix with mean position, smallest city and state, and the load date.
SELECT geolocation_zip_code_prefix,
       round(avg(geolocation_lat::DOUBLE), 16)::DECIMAL(20,16) AS geolocation_lat,
       round(avg(geolocation_lng::DOUBLE), 16)::DECIMAL(20,16) AS geolocation_lng,
       min(geolocation_city) AS geolocation_city, min(geolocation_state) AS geolocation_state,
       TIMESTAMP '2024-01-15 00:00:00' AS geolocation_created_date
FROM geolocation GROUP BY geolocation_zip_code_prefix
