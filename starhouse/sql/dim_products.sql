-- Product dimension keyed in product_id order (ties by the other columns).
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
           GROUP BY c),
     r AS (SELECT p.*, k.slope,
                  coalesce(nullif(p.product_length_cm, 0)::DOUBLE, m.ml) AS rl,
                  coalesce(nullif(p.product_height_cm, 0)::DOUBLE, m.mh) AS rh,
                  coalesce(nullif(p.product_width_cm, 0)::DOUBLE, m.mw) AS rw
           FROM p LEFT JOIN m ON p.c = m.c LEFT JOIN k ON p.c = k.c)
, sp AS (SELECT product_id, c AS product_category_name,
       CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0
            THEN CAST(round(slope * rl * rh * rw) AS INTEGER) ELSE product_weight_g END AS product_weight_g,
       CAST(round_even(rl, 0) AS INTEGER) AS product_length_cm,
       CAST(round_even(rh, 0) AS INTEGER) AS product_height_cm,
       CAST(round_even(rw, 0) AS INTEGER) AS product_width_cm
FROM r)
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
              product_height_cm NULLS LAST, product_width_cm NULLS LAST, product_category_name NULLS LAST) AS BIGINT) AS product_key,
       product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_category_name
FROM sp
