-- Rows breaking the bronze load contract, per table, column and problem.
SELECT * FROM (
  SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_id) > 50)::BIGINT AS rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_unique_id) > 50)::BIGINT AS rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_zip_code_prefix) > 30)::BIGINT AS rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_city) > 100)::BIGINT AS rows FROM customers
  UNION ALL SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_state) > 2)::BIGINT AS rows FROM customers
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(geolocation_zip_code_prefix) > 30)::BIGINT AS rows FROM geolocation
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(geolocation_city) > 50)::BIGINT AS rows FROM geolocation
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(geolocation_state) > 2)::BIGINT AS rows FROM geolocation
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'overflow' AS problem, count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND TRY_CAST(geolocation_lat AS DECIMAL(20,16)) IS NULL)::BIGINT AS rows FROM geolocation
  UNION ALL SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'overflow' AS problem, count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND TRY_CAST(geolocation_lng AS DECIMAL(20,16)) IS NULL)::BIGINT AS rows FROM geolocation
  UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE order_item_id IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE product_id IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE seller_id IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE shipping_limit_date IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE price IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE freight_value IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(order_id) > 50)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(product_id) > 50)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(seller_id) > 50)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'price' AS column_name, 'overflow' AS problem, count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(price AS DECIMAL(10,2)) IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'overflow' AS problem, count(*) FILTER (WHERE freight_value IS NOT NULL AND TRY_CAST(freight_value AS DECIMAL(10,2)) IS NULL)::BIGINT AS rows FROM order_items
  UNION ALL SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(order_id) > 50)::BIGINT AS rows FROM order_payments
  UNION ALL SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(payment_type) > 50)::BIGINT AS rows FROM order_payments
  UNION ALL SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'overflow' AS problem, count(*) FILTER (WHERE payment_value IS NOT NULL AND TRY_CAST(payment_value AS DECIMAL(10,2)) IS NULL)::BIGINT AS rows FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(review_id) > 50)::BIGINT AS rows FROM order_reviews
  UNION ALL SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(order_id) > 50)::BIGINT AS rows FROM order_reviews
  UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(order_id) > 50)::BIGINT AS rows FROM shop_orders
  UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(customer_id) > 50)::BIGINT AS rows FROM shop_orders
  UNION ALL SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(order_status) > 50)::BIGINT AS rows FROM shop_orders
  UNION ALL SELECT 'products' AS table_name, 'product_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(product_id) > 50)::BIGINT AS rows FROM products
  UNION ALL SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(product_category_name) > 100)::BIGINT AS rows FROM products
  UNION ALL SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(seller_id) > 50)::BIGINT AS rows FROM sellers
  UNION ALL SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(seller_zip_code_prefix) > 10)::BIGINT AS rows FROM sellers
  UNION ALL SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(seller_city) > 100)::BIGINT AS rows FROM sellers
  UNION ALL SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(seller_state) > 2)::BIGINT AS rows FROM sellers
  UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(product_category_name) > 100)::BIGINT AS rows FROM category_translation
  UNION ALL SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(product_category_name_english) > 100)::BIGINT AS rows FROM category_translation
  UNION ALL SELECT 'states' AS table_name, 'id' AS column_name, 'null_required' AS problem, count(*) FILTER (WHERE id IS NULL)::BIGINT AS rows FROM states
  UNION ALL SELECT 'states' AS table_name, 'state_code' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(state_code) > 2)::BIGINT AS rows FROM states
  UNION ALL SELECT 'states' AS table_name, 'state_name' AS column_name, 'too_long' AS problem, count(*) FILTER (WHERE length(state_name) > 50)::BIGINT AS rows FROM states)
WHERE rows > 0
