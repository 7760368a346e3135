-- Goods, freight and grand total per order from its item lines.
SELECT order_id,
       count(*)::BIGINT AS items,
       sum(price)::DECIMAL(20,2) AS goods,
       sum(freight_value)::DECIMAL(20,2) AS freight,
       (sum(price) + sum(freight_value))::DECIMAL(21,2) AS total
FROM order_items
GROUP BY order_id
