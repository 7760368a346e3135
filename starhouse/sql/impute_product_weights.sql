-- Missing or non-positive weights become slope times the unrounded imputed volume.
WITH p AS (SELECT *, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c FROM products),
     m AS (SELECT c, median(product_length_cm::DOUBLE) AS ml, median(product_height_cm::DOUBLE) AS mh,
                  median(product_width_cm::DOUBLE) AS mw
           FROM p WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
                    AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
           GROUP BY c),
     k AS (SELECT c, sum(v * w) / sum(v * v) AS slope
           FROM (SELECT c, product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS v,
                        product_weight_g::DOUBLE AS w FROM p
                 WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0
                   AND product_width_cm > 0)
           GROUP BY c)
SELECT p.product_id,
       CASE WHEN p.product_weight_g IS NULL OR p.product_weight_g <= 0
            THEN CAST(round(k.slope * coalesce(nullif(p.product_length_cm, 0)::DOUBLE, m.ml)
                                    * coalesce(nullif(p.product_height_cm, 0)::DOUBLE, m.mh)
                                    * coalesce(nullif(p.product_width_cm, 0)::DOUBLE, m.mw)) AS INTEGER)
            ELSE p.product_weight_g END AS product_weight_g
FROM p LEFT JOIN m ON p.c = m.c LEFT JOIN k ON p.c = k.c
