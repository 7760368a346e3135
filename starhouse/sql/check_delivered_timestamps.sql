-- Delivered orders missing any of their five timestamps, naming the missing ones.
SELECT order_id, missing_columns FROM (
  SELECT order_id, concat_ws(',',
           CASE WHEN order_purchase_timestamp IS NULL THEN 'order_purchase_timestamp' END,
           CASE WHEN order_approved_at IS NULL THEN 'order_approved_at' END,
           CASE WHEN order_delivered_carrier_date IS NULL THEN 'order_delivered_carrier_date' END,
           CASE WHEN order_delivered_customer_date IS NULL THEN 'order_delivered_customer_date' END,
           CASE WHEN order_estimated_delivery_date IS NULL THEN 'order_estimated_delivery_date' END) AS missing_columns
  FROM shop_orders WHERE order_status = 'delivered')
WHERE missing_columns <> ''
