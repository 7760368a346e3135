-- Distinct order statuses, NULL included, with their row counts.
SELECT order_status, count(*)::BIGINT AS orders FROM shop_orders GROUP BY order_status
