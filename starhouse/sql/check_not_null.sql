-- Rows with a NULL among their table's required columns, naming those columns.
SELECT * FROM (
  SELECT 'products' AS table_name, CAST(product_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN product_name_length IS NULL THEN 'product_name_length' END, CASE WHEN product_description_length IS NULL THEN 'product_description_length' END, CASE WHEN product_photos_qty IS NULL THEN 'product_photos_qty' END, CASE WHEN product_weight_g IS NULL THEN 'product_weight_g' END, CASE WHEN product_length_cm IS NULL THEN 'product_length_cm' END, CASE WHEN product_height_cm IS NULL THEN 'product_height_cm' END, CASE WHEN product_width_cm IS NULL THEN 'product_width_cm' END) AS missing_columns FROM products
  UNION ALL SELECT 'shop_orders' AS table_name, CAST(order_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN customer_id IS NULL THEN 'customer_id' END) AS missing_columns FROM shop_orders
  UNION ALL SELECT 'order_payments' AS table_name, CAST(order_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN payment_sequential IS NULL THEN 'payment_sequential' END, CASE WHEN payment_type IS NULL THEN 'payment_type' END, CASE WHEN payment_installments IS NULL THEN 'payment_installments' END, CASE WHEN payment_value IS NULL THEN 'payment_value' END) AS missing_columns FROM order_payments
  UNION ALL SELECT 'order_reviews' AS table_name, CAST(review_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN review_id IS NULL THEN 'review_id' END, CASE WHEN order_id IS NULL THEN 'order_id' END, CASE WHEN review_score IS NULL THEN 'review_score' END, CASE WHEN review_creation_date IS NULL THEN 'review_creation_date' END, CASE WHEN review_answer_timestamp IS NULL THEN 'review_answer_timestamp' END) AS missing_columns FROM order_reviews
  UNION ALL SELECT 'sellers' AS table_name, CAST(seller_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN seller_id IS NULL THEN 'seller_id' END, CASE WHEN seller_zip_code_prefix IS NULL THEN 'seller_zip_code_prefix' END, CASE WHEN seller_city IS NULL THEN 'seller_city' END, CASE WHEN seller_state IS NULL THEN 'seller_state' END) AS missing_columns FROM sellers
  UNION ALL SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN customer_id IS NULL THEN 'customer_id' END, CASE WHEN customer_unique_id IS NULL THEN 'customer_unique_id' END, CASE WHEN customer_zip_code_prefix IS NULL THEN 'customer_zip_code_prefix' END, CASE WHEN customer_city IS NULL THEN 'customer_city' END, CASE WHEN customer_state IS NULL THEN 'customer_state' END) AS missing_columns FROM customers
  UNION ALL SELECT 'category_translation' AS table_name, CAST(product_category_name AS VARCHAR) AS record_id, concat_ws(',', CASE WHEN product_category_name IS NULL THEN 'product_category_name' END, CASE WHEN product_category_name_english IS NULL THEN 'product_category_name_english' END) AS missing_columns FROM category_translation)
WHERE missing_columns <> ''
