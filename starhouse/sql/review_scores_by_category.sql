-- Mean imputed review score and review count per English category of the reviewed order's items.
WITH m AS (SELECT median(review_score::DOUBLE) AS m FROM order_reviews),
     r AS (SELECT order_id, coalesce(review_score, CAST(round(m.m) AS INTEGER)) AS review_score FROM order_reviews, m),
     t AS (SELECT product_category_name, min(product_category_name_english) AS e FROM category_translation GROUP BY 1),
     p AS (SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c FROM products),
     pc AS (SELECT p.product_id, coalesce(t.e, p.c) AS category_english FROM p LEFT JOIN t ON p.c = t.product_category_name),
     oc AS (SELECT DISTINCT i.order_id, pc.category_english FROM order_items i JOIN pc ON i.product_id = pc.product_id)
SELECT oc.category_english, count(*)::BIGINT AS reviews, avg(r.review_score) AS mean_score
FROM r JOIN oc ON r.order_id = oc.order_id GROUP BY oc.category_english
