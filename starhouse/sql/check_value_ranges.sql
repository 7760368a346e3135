-- Values out of their allowed range, one row per row and broken rule.
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, product_id AS record_id, product_weight_g::DOUBLE AS value FROM products WHERE product_weight_g <= 0
UNION ALL SELECT 'products', 'product_length_cm', product_id, product_length_cm::DOUBLE FROM products WHERE product_length_cm <= 0
UNION ALL SELECT 'products', 'product_height_cm', product_id, product_height_cm::DOUBLE FROM products WHERE product_height_cm <= 0
UNION ALL SELECT 'products', 'product_width_cm', product_id, product_width_cm::DOUBLE FROM products WHERE product_width_cm <= 0
UNION ALL SELECT 'products', 'product_name_length', product_id, product_name_length::DOUBLE FROM products WHERE product_name_length <= 0
UNION ALL SELECT 'products', 'product_description_length', product_id, product_description_length::DOUBLE FROM products WHERE product_description_length < 0
UNION ALL SELECT 'products', 'product_photos_qty', product_id, product_photos_qty::DOUBLE FROM products WHERE product_photos_qty < 0
UNION ALL SELECT 'order_items', 'price', order_id, price::DOUBLE FROM order_items WHERE price <= 0
UNION ALL SELECT 'order_items', 'freight_value', order_id, freight_value::DOUBLE FROM order_items WHERE freight_value < 0
UNION ALL SELECT 'order_payments', 'payment_value', order_id, payment_value::DOUBLE FROM order_payments WHERE payment_value <= 0
UNION ALL SELECT 'order_reviews', 'review_score', review_id, review_score::DOUBLE FROM order_reviews WHERE review_score <= 0
