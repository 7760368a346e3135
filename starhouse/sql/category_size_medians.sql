-- Per cleaned category, interpolated medians over rows with weight and sizes all present.
SELECT coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS product_category_name,
       median(product_weight_g::DOUBLE) AS median_weight_g,
       median(product_length_cm::DOUBLE) AS median_length_cm,
       median(product_height_cm::DOUBLE) AS median_height_cm,
       median(product_width_cm::DOUBLE) AS median_width_cm
FROM products
WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
  AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
GROUP BY 1
