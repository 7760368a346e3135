-- Item lines with their order's customer, status and purchase time.
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
       o.customer_id, o.order_status, o.order_purchase_timestamp
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
