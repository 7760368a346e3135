-- People with more than one distinct order.
SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS orders,
       min(o.order_purchase_timestamp) AS first_purchase, max(o.order_purchase_timestamp) AS last_purchase
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
WHERE c.customer_unique_id IS NOT NULL
GROUP BY c.customer_unique_id
HAVING count(DISTINCT o.order_id) > 1
