-- Per cleaned category, the least-squares slope through the origin of weight on volume.
WITH p AS (SELECT coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c,
                  product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS v,
                  product_weight_g::DOUBLE AS w
           FROM products
           WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0 AND product_width_cm > 0)
SELECT c AS product_category_name, sum(v * w) / sum(v * v) AS slope, count(*)::BIGINT AS training_rows
FROM p GROUP BY c
