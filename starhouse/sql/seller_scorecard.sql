WITH sent AS (SELECT order_id, min(order_delivered_carrier_date) AS sent FROM shop_orders GROUP BY order_id),
lines AS (
    SELECT seller_id, count(*) AS lines, count(sent) AS dispatched,
           count(*) FILTER (WHERE sent > shipping_limit_date) AS late
    FROM order_items LEFT JOIN sent USING (order_id) GROUP BY seller_id),
scores AS (
    SELECT seller_id, count(*) AS reviews, avg(review_score) AS mean_score
    FROM (SELECT DISTINCT seller_id, order_id FROM order_items)
    JOIN (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5)
    USING (order_id) GROUP BY seller_id)
SELECT seller_id, lines, dispatched, late, CASE WHEN dispatched > 0 THEN late / dispatched END AS late_share,
       coalesce(reviews, 0) AS reviews, mean_score
FROM lines LEFT JOIN scores USING (seller_id)
