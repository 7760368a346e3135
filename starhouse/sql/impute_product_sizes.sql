-- Missing or zero sizes take the category median (half to even); raw_* keep the unrounded values.
WITH p AS (SELECT *, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c FROM products),
     m AS (SELECT c, median(product_length_cm::DOUBLE) AS ml, median(product_height_cm::DOUBLE) AS mh,
                  median(product_width_cm::DOUBLE) AS mw
           FROM p WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
                    AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
           GROUP BY c),
     r AS (SELECT p.product_id,
                  coalesce(nullif(p.product_length_cm, 0)::DOUBLE, m.ml) AS raw_length,
                  coalesce(nullif(p.product_height_cm, 0)::DOUBLE, m.mh) AS raw_height,
                  coalesce(nullif(p.product_width_cm, 0)::DOUBLE, m.mw) AS raw_width
           FROM p LEFT JOIN m ON p.c = m.c)
SELECT product_id, CAST(round_even(raw_length, 0) AS INTEGER) AS product_length_cm,
       CAST(round_even(raw_height, 0) AS INTEGER) AS product_height_cm,
       CAST(round_even(raw_width, 0) AS INTEGER) AS product_width_cm, raw_length, raw_height, raw_width
FROM r
