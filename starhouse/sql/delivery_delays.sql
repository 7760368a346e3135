-- Per purchase month: delivered orders, mean days after the promised date, share delivered on a later day.
WITH d AS (SELECT date_trunc('month', CAST(order_purchase_timestamp AS DATE))::DATE AS month_start,
                  date_diff('day', order_estimated_delivery_date::DATE, order_delivered_customer_date::DATE) AS delay
           FROM shop_orders WHERE order_status = 'delivered')
SELECT month_start, count(*)::BIGINT AS delivered, avg(delay) AS mean_delay_days,
       avg(CASE WHEN delay > 0 THEN 1.0 ELSE 0.0 END) AS late_share
FROM d WHERE delay IS NOT NULL GROUP BY month_start
