-- Repeated keys in every lookup a join relies on, with rows and distinct whole rows per key.
SELECT 'states' AS table_name, state_code AS key_value, count(*)::BIGINT AS rows, count(DISTINCT s)::BIGINT AS variants
FROM (SELECT state_code, states AS s FROM states) WHERE state_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'category_translation', product_category_name, count(*), count(DISTINCT t)
FROM (SELECT product_category_name, category_translation AS t FROM category_translation) WHERE product_category_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'city_aliases', scope || ':' || alias, count(*), count(DISTINCT a)
FROM (SELECT scope, alias, city_aliases AS a FROM city_aliases) WHERE scope IS NOT NULL AND alias IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'customers', customer_id, count(*), count(DISTINCT c)
FROM (SELECT customer_id, customers AS c FROM customers) WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'sellers', seller_id, count(*), count(DISTINCT s)
FROM (SELECT seller_id, sellers AS s FROM sellers) WHERE seller_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'products', product_id, count(*), count(DISTINCT p)
FROM (SELECT product_id, products AS p FROM products) WHERE product_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', order_id, count(*), count(DISTINCT o)
FROM (SELECT order_id, shop_orders AS o FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
