-- ZIPs of customers whose city is unknown to geolocation although the ZIP is known.
SELECT DISTINCT customer_zip_code_prefix
FROM customers
WHERE customer_city IS NOT NULL
  AND customer_city NOT IN (SELECT geolocation_city FROM geolocation WHERE geolocation_city IS NOT NULL)
  AND customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geolocation)
