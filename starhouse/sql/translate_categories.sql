-- English category per product, falling back to the cleaned Portuguese name.
WITH p AS (SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c FROM products),
     t AS (SELECT product_category_name, min(product_category_name_english) AS e
           FROM category_translation GROUP BY product_category_name)
SELECT p.product_id, p.c AS product_category_name, coalesce(t.e, p.c) AS category_english
FROM p LEFT JOIN t ON p.c = t.product_category_name
