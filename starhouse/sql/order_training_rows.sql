-- Delivered orders with all four milestones present and strictly increasing.
SELECT order_id, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
       order_delivered_customer_date
FROM shop_orders
WHERE order_status = 'delivered'
  AND order_purchase_timestamp < order_approved_at
  AND order_approved_at < order_delivered_carrier_date
  AND order_delivered_carrier_date < order_delivered_customer_date
