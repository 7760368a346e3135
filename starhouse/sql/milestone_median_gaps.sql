-- Exact median gaps between consecutive milestones over clean delivered orders.
WITH t AS (SELECT epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS g1,
                  epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS g2,
                  epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS g3
           FROM shop_orders
           WHERE order_status = 'delivered'
             AND order_purchase_timestamp < order_approved_at
             AND order_approved_at < order_delivered_carrier_date
             AND order_delivered_carrier_date < order_delivered_customer_date)
SELECT to_microseconds(CAST(round(median(g1::DOUBLE)) AS BIGINT)) AS approve_gap,
       to_microseconds(CAST(round(median(g2::DOUBLE)) AS BIGINT)) AS carrier_gap,
       to_microseconds(CAST(round(median(g3::DOUBLE)) AS BIGINT)) AS delivery_gap
FROM t
