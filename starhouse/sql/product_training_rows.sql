-- Product rows fit to learn size medians ('medians') and the weight slope ('slope') from.
WITH p AS (SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS product_category_name,
                  product_weight_g, product_length_cm, product_height_cm, product_width_cm FROM products)
SELECT 'medians' AS rows_for, * FROM p
WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
  AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
UNION ALL
SELECT 'slope' AS rows_for, * FROM p
WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0
