WITH sampled AS (
    SELECT geolocation_zip_code_prefix AS zip, geolocation_state AS state, count(*) AS n
    FROM geolocation WHERE geolocation_state IN (SELECT state_code FROM states) GROUP BY zip, state),
records AS (
    SELECT 'customers' AS table_name, customer_id AS record_id, customer_zip_code_prefix AS zip_code_prefix,
           customer_state AS state_code FROM customers
    UNION
    SELECT 'sellers', seller_id, seller_zip_code_prefix, seller_state FROM sellers)
SELECT table_name, record_id, zip_code_prefix, state_code,
       (SELECT state FROM sampled s WHERE s.zip = zip_code_prefix ORDER BY n DESC, state LIMIT 1) AS suggestion
FROM records r
WHERE EXISTS (SELECT 1 FROM sampled s WHERE s.zip = r.zip_code_prefix)
  AND NOT EXISTS (SELECT 1 FROM sampled s WHERE s.zip = r.zip_code_prefix AND s.state = r.state_code)
