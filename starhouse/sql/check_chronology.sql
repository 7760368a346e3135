-- Delivered orders whose milestones go backwards, and reviews answered before creation.
WITH o AS (SELECT * FROM shop_orders WHERE order_status = 'delivered')
SELECT 'shop_orders' AS table_name, order_id AS record_id, 'order_purchase_timestamp>order_approved_at' AS rule FROM o WHERE order_purchase_timestamp > order_approved_at
UNION ALL SELECT 'shop_orders', order_id, 'order_purchase_timestamp>order_delivered_carrier_date' FROM o WHERE order_purchase_timestamp > order_delivered_carrier_date
UNION ALL SELECT 'shop_orders', order_id, 'order_purchase_timestamp>order_delivered_customer_date' FROM o WHERE order_purchase_timestamp > order_delivered_customer_date
UNION ALL SELECT 'shop_orders', order_id, 'order_approved_at>order_delivered_carrier_date' FROM o WHERE order_approved_at > order_delivered_carrier_date
UNION ALL SELECT 'shop_orders', order_id, 'order_approved_at>order_delivered_customer_date' FROM o WHERE order_approved_at > order_delivered_customer_date
UNION ALL SELECT 'shop_orders', order_id, 'order_delivered_carrier_date>order_delivered_customer_date' FROM o WHERE order_delivered_carrier_date > order_delivered_customer_date
UNION ALL SELECT 'order_reviews', review_id, 'review_creation_date>review_answer_timestamp' FROM order_reviews WHERE review_creation_date > review_answer_timestamp
