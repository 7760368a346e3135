-- One keyed row per observed status with its group.
SELECT CAST(row_number() OVER (ORDER BY status NULLS LAST) AS BIGINT) AS status_key, status,
       CASE WHEN status = 'delivered' THEN 'final'
            WHEN status IN ('shipped', 'approved', 'invoiced', 'processing') THEN 'in_progress'
            ELSE 'canceled' END AS status_group
FROM (SELECT DISTINCT order_status AS status FROM shop_orders)
