-- Rows published per gold table.
SELECT 'dim_customers' AS table_name, count(*)::BIGINT AS rows FROM customers c JOIN states t ON c.customer_state = t.state_code
UNION ALL SELECT 'dim_sellers', count(*) FROM sellers s JOIN states t ON s.seller_state = t.state_code
UNION ALL SELECT 'dim_products', count(*) FROM products
UNION ALL SELECT 'dim_status', count(*) FROM (SELECT DISTINCT order_status FROM shop_orders)
UNION ALL SELECT 'dim_calendar', count(*) FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) FROM shop_orders)
UNION ALL SELECT 'fact_sales', count(*) FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN (SELECT c.customer_id FROM customers c JOIN states t ON c.customer_state = t.state_code) dc
         ON o.customer_id = dc.customer_id
  LEFT JOIN (SELECT s.seller_id FROM sellers s JOIN states t ON s.seller_state = t.state_code) ds
         ON i.seller_id = ds.seller_id
  LEFT JOIN (SELECT product_id FROM products) dp ON i.product_id = dp.product_id
