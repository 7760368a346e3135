-- Distinct purchase dates, NULL included, with their row counts.
SELECT CAST(order_purchase_timestamp AS DATE) AS purchase_date, count(*)::BIGINT AS orders
FROM shop_orders GROUP BY 1
