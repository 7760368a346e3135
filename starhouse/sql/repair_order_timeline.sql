-- Every order with approval, carrier and delivery repaired left to right by the median gaps.
WITH t AS (SELECT epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp) AS g1,
                  epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at) AS g2,
                  epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date) AS g3
           FROM shop_orders
           WHERE order_status = 'delivered'
             AND order_purchase_timestamp < order_approved_at
             AND order_approved_at < order_delivered_carrier_date
             AND order_delivered_carrier_date < order_delivered_customer_date),
     g AS (SELECT to_microseconds(CAST(round(median(g1::DOUBLE)) AS BIGINT)) AS g1,
                  to_microseconds(CAST(round(median(g2::DOUBLE)) AS BIGINT)) AS g2,
                  to_microseconds(CAST(round(median(g3::DOUBLE)) AS BIGINT)) AS g3 FROM t),
     a AS (SELECT o.*, g.g2, g.g3,
                  CASE WHEN o.order_approved_at IS NULL OR o.order_approved_at <= o.order_purchase_timestamp
                       THEN o.order_purchase_timestamp + g.g1 ELSE o.order_approved_at END AS ap
           FROM shop_orders o, g),
     c AS (SELECT *, CASE WHEN order_delivered_carrier_date IS NULL OR order_delivered_carrier_date <= ap
                          THEN ap + g2 ELSE order_delivered_carrier_date END AS ca FROM a)
SELECT order_id, order_status, order_purchase_timestamp, ap AS order_approved_at, ca AS order_delivered_carrier_date,
       CASE WHEN order_delivered_customer_date IS NULL OR order_delivered_customer_date <= ca
            THEN ca + g3 ELSE order_delivered_customer_date END AS order_delivered_customer_date,
       order_estimated_delivery_date
FROM c
