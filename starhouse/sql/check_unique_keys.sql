-- Repeated product and order ids, plus a (NULL, 0) row when a product id is NULL.
SELECT 'products' AS table_name, product_id AS key_value, count(*)::BIGINT AS rows
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'products', NULL, 0::BIGINT FROM (SELECT 1 FROM products WHERE product_id IS NULL LIMIT 1)
UNION ALL
SELECT 'shop_orders', order_id, count(*)::BIGINT FROM shop_orders
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
