-- The month with most revenue, then the best day inside it.
WITH sc AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix,
         coalesce(a.city, trim(c.customer_city, ' ')) AS customer_city, trim(t.state_name, ' ') AS customer_state
  FROM customers c JOIN states t ON c.customer_state = t.state_code
  LEFT JOIN (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'customer' GROUP BY alias) a
         ON lower(c.customer_city) = a.alias),
ss AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, coalesce(a.city, trim(s.seller_city, ' ')) AS seller_city,
         t.state_name AS seller_state
  FROM sellers s JOIN states t ON s.seller_state = t.state_code
  LEFT JOIN (SELECT alias, min(city) AS city FROM city_aliases WHERE scope = 'seller' GROUP BY alias) a
         ON lower(trim(s.seller_city, ' ')) = a.alias),
sp AS (
  SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS product_category_name
  FROM products),
geo AS (
  SELECT geolocation_zip_code_prefix AS zip, round(avg(geolocation_lat::DOUBLE), 16) AS lat,
         round(avg(geolocation_lng::DOUBLE), 16) AS lng
  FROM geolocation GROUP BY geolocation_zip_code_prefix),
f AS (
  SELECT i.order_id, i.order_item_id, i.price, i.freight_value, i.price + i.freight_value AS total,
         o.order_status, CAST(o.order_purchase_timestamp AS DATE) AS purchase_date,
         sc.customer_id, sc.customer_unique_id, sc.customer_state, sc.customer_zip_code_prefix,
         ss.seller_id, ss.seller_city, ss.seller_state, ss.seller_zip_code_prefix,
         sp.product_id, sp.product_category_name
  FROM order_items i
  JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN sc ON o.customer_id = sc.customer_id
  LEFT JOIN ss ON i.seller_id = ss.seller_id
  LEFT JOIN sp ON i.product_id = sp.product_id)
, periods AS (
  SELECT 'year' AS grain, date_trunc('year', purchase_date)::DATE AS period_start, order_id, total FROM f WHERE purchase_date IS NOT NULL
  UNION ALL SELECT 'quarter', date_trunc('quarter', purchase_date)::DATE, order_id, total FROM f WHERE purchase_date IS NOT NULL
  UNION ALL SELECT 'four_month', make_date(year(purchase_date), CAST(floor((month(purchase_date) - 1) / 4) * 4 + 1 AS INTEGER), 1), order_id, total FROM f WHERE purchase_date IS NOT NULL
  UNION ALL SELECT 'month', date_trunc('month', purchase_date)::DATE, order_id, total FROM f WHERE purchase_date IS NOT NULL
  UNION ALL SELECT 'day', purchase_date, order_id, total FROM f WHERE purchase_date IS NOT NULL),
ot AS (SELECT grain, period_start, sum(total)::DECIMAL(21,2) AS revenue, count(*)::BIGINT AS items,
              count(DISTINCT order_id)::BIGINT AS orders FROM periods GROUP BY grain, period_start)

, pm AS (SELECT period_start AS peak_month, revenue AS month_revenue FROM ot WHERE grain = 'month'
         ORDER BY revenue DESC, period_start LIMIT 1)
SELECT pm.peak_month, pm.month_revenue, d.period_start AS peak_day, d.revenue AS day_revenue
FROM pm JOIN ot d ON d.grain = 'day' AND date_trunc('month', d.period_start)::DATE = pm.peak_month
ORDER BY d.revenue DESC, d.period_start LIMIT 1
