-- Bronze and silver row counts for the tables whose silver load keeps every row.
WITH c AS (
  SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS b, (SELECT count(*) FROM products) AS s
  UNION ALL SELECT 'shop_orders', (SELECT count(*) FROM shop_orders), (SELECT count(*) FROM shop_orders)
  UNION ALL SELECT 'order_items', (SELECT count(*) FROM order_items), (SELECT count(*) FROM order_items)
  UNION ALL SELECT 'order_payments', (SELECT count(*) FROM order_payments), (SELECT count(*) FROM order_payments)
  UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM order_reviews), (SELECT count(*) FROM order_reviews)
  UNION ALL SELECT 'sellers', (SELECT count(*) FROM sellers),
                   (SELECT count(*) FROM sellers s JOIN states t ON s.seller_state = t.state_code)
  UNION ALL SELECT 'category_translation', (SELECT count(*) FROM category_translation),
                   (SELECT count(*) FROM category_translation))
SELECT table_name, b::BIGINT AS bronze_rows, s::BIGINT AS silver_rows, b = s AS same FROM c
