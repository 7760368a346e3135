-- One row per ZIP prefix: mean position, smallest city and state, sample count.
SELECT geolocation_zip_code_prefix AS zip_code_prefix,
       round(avg(geolocation_lat::DOUBLE), 16)::DECIMAL(20,16) AS lat,
       round(avg(geolocation_lng::DOUBLE), 16)::DECIMAL(20,16) AS lng,
       min(geolocation_city) AS city, min(geolocation_state) AS state, count(*)::BIGINT AS samples
FROM geolocation
GROUP BY geolocation_zip_code_prefix
