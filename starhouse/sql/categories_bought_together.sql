WITH found AS (
    SELECT DISTINCT order_id, trim(product_category_name, ' ') AS category
    FROM order_items JOIN products USING (product_id)
    WHERE trim(product_category_name, ' ') NOT IN ('', 'n/a')),
single AS (SELECT category, count(*) AS n FROM found GROUP BY category),
pairs AS (
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS orders
    FROM found a JOIN found b ON a.order_id = b.order_id AND a.category < b.category
    GROUP BY a.category, b.category)
SELECT category_a, category_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM found) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN single a ON a.category = category_a JOIN single b ON b.category = category_b
