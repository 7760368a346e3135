-- Rows written per silver table.
SELECT 'silver_products' AS table_name, count(*)::BIGINT AS rows FROM products
UNION ALL SELECT 'silver_orders', count(*) FROM shop_orders
UNION ALL SELECT 'silver_order_items', count(*) FROM order_items
UNION ALL SELECT 'silver_payments', count(*) FROM order_payments
UNION ALL SELECT 'silver_reviews', count(*) FROM order_reviews
UNION ALL SELECT 'silver_sellers', count(*) FROM sellers s JOIN states t ON s.seller_state = t.state_code
UNION ALL SELECT 'silver_customers', count(*) FROM customers c JOIN states t ON c.customer_state = t.state_code
UNION ALL SELECT 'silver_geolocation', count(DISTINCT coalesce(geolocation_zip_code_prefix, '<null>')) FROM geolocation
UNION ALL SELECT 'silver_category_translation', count(*) FROM category_translation
