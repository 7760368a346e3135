-- Sales fact: items joined to orders with five dimension keys, keyed in (order_id, order_item_id) order.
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
  FROM geolocation GROUP BY geolocation_zip_code_prefix)
, dc AS (SELECT sc.customer_id, sc.customer_unique_id, sc.customer_city, sc.customer_state,
                coalesce(g.lat, 0)::DECIMAL(20,16) AS customer_city_lat, coalesce(g.lng, 0)::DECIMAL(20,16) AS customer_city_lng
         FROM sc LEFT JOIN geo g ON sc.customer_zip_code_prefix = g.zip)
, dcust AS (SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS LAST, customer_unique_id NULLS LAST,
                   customer_city NULLS LAST, customer_state NULLS LAST, customer_city_lat NULLS LAST,
                   customer_city_lng NULLS LAST) AS BIGINT) AS customer_key, * FROM dc)
, ds AS (SELECT ss.seller_id, ss.seller_city, ss.seller_state,
                coalesce(g.lat, 0)::DECIMAL(20,16) AS seller_city_lat, coalesce(g.lng, 0)::DECIMAL(20,16) AS seller_city_lng
         FROM ss LEFT JOIN geo g ON ss.seller_zip_code_prefix = g.zip)
, dsell AS (SELECT CAST(row_number() OVER (ORDER BY seller_id NULLS LAST, seller_city NULLS LAST, seller_state NULLS LAST,
                   seller_city_lat NULLS LAST, seller_city_lng NULLS LAST) AS BIGINT) AS seller_key, * FROM ds)
, pp AS (SELECT *, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS c FROM products),
     m AS (SELECT c, median(product_length_cm::DOUBLE) AS ml, median(product_height_cm::DOUBLE) AS mh,
                  median(product_width_cm::DOUBLE) AS mw
           FROM pp WHERE product_weight_g IS NOT NULL AND product_length_cm IS NOT NULL
                    AND product_height_cm IS NOT NULL AND product_width_cm IS NOT NULL
           GROUP BY c),
     k AS (SELECT c, sum(v * w) / sum(v * v) AS slope
           FROM (SELECT c, product_length_cm::DOUBLE * product_height_cm::DOUBLE * product_width_cm::DOUBLE AS v,
                        product_weight_g::DOUBLE AS w FROM pp
                 WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0
                   AND product_width_cm > 0)
           GROUP BY c),
     r AS (SELECT p.*, k.slope,
                  coalesce(nullif(p.product_length_cm, 0)::DOUBLE, m.ml) AS rl,
                  coalesce(nullif(p.product_height_cm, 0)::DOUBLE, m.mh) AS rh,
                  coalesce(nullif(p.product_width_cm, 0)::DOUBLE, m.mw) AS rw
           FROM pp p LEFT JOIN m ON p.c = m.c LEFT JOIN k ON p.c = k.c)
, spi AS (SELECT product_id, c AS product_category_name,
       CASE WHEN product_weight_g IS NULL OR product_weight_g <= 0
            THEN CAST(round(slope * rl * rh * rw) AS INTEGER) ELSE product_weight_g END AS product_weight_g,
       CAST(round_even(rl, 0) AS INTEGER) AS product_length_cm,
       CAST(round_even(rh, 0) AS INTEGER) AS product_height_cm,
       CAST(round_even(rw, 0) AS INTEGER) AS product_width_cm
FROM r)
, dprod AS (SELECT CAST(row_number() OVER (ORDER BY product_id NULLS LAST, product_weight_g NULLS LAST, product_length_cm NULLS LAST,
              product_height_cm NULLS LAST, product_width_cm NULLS LAST, product_category_name NULLS LAST) AS BIGINT) AS product_key,
       product_id, product_weight_g, product_length_cm, product_height_cm, product_width_cm, product_category_name
FROM spi)
, dstat AS (SELECT CAST(row_number() OVER (ORDER BY status NULLS LAST) AS BIGINT) AS status_key, status
           FROM (SELECT DISTINCT order_status AS status FROM shop_orders))
, dcal AS (SELECT CAST(row_number() OVER (ORDER BY d NULLS LAST) AS BIGINT) AS date_key, d
           FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders))
, rows AS (
  SELECT i.order_id, i.order_item_id, dcust.customer_key, dsell.seller_key, dprod.product_key, dstat.status_key,
         dcal.date_key AS date_purchase_key, i.price, i.freight_value, (i.price + i.freight_value)::DECIMAL(11,2) AS total
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  LEFT JOIN dcust ON o.customer_id = dcust.customer_id
  LEFT JOIN dsell ON i.seller_id = dsell.seller_id
  LEFT JOIN dprod ON i.product_id = dprod.product_id
  LEFT JOIN dstat ON o.order_status = dstat.status
  LEFT JOIN dcal ON CAST(o.order_purchase_timestamp AS DATE) = dcal.d)
, fact AS (
  SELECT CAST(row_number() OVER (ORDER BY order_id NULLS LAST, order_item_id NULLS LAST, customer_key NULLS LAST,
              seller_key NULLS LAST, product_key NULLS LAST, status_key NULLS LAST, date_purchase_key NULLS LAST,
              price NULLS LAST, freight_value NULLS LAST, total NULLS LAST) AS BIGINT) AS order_key, *
  FROM rows)
SELECT * FROM fact
