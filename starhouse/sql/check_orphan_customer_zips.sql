-- Customer ZIP prefixes with no geolocation sample, with their customer rows.
SELECT customer_zip_code_prefix, count(*)::BIGINT AS customers
FROM customers
WHERE customer_zip_code_prefix IS NOT NULL
  AND customer_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation
                                       WHERE geolocation_zip_code_prefix IS NOT NULL)
GROUP BY customer_zip_code_prefix
