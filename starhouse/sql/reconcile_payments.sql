-- Orders whose payments do not add up to goods plus freight, or that lack one side.
WITH i AS (SELECT order_id, sum(price) + sum(freight_value) AS items_total, true AS has_items
           FROM order_items GROUP BY order_id),
     p AS (SELECT order_id, sum(payment_value) AS paid, true AS has_payments
           FROM order_payments GROUP BY order_id),
     j AS (SELECT coalesce(i.order_id, p.order_id) AS order_id, i.items_total, p.paid,
                  CASE WHEN p.has_payments IS NULL THEN 'no_payment'
                       WHEN i.has_items IS NULL THEN 'no_items'
                       WHEN p.paid IS DISTINCT FROM i.items_total THEN 'mismatch' END AS issue
           FROM i FULL JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total::DECIMAL(21,2) AS items_total, paid::DECIMAL(20,2) AS paid,
       (paid - items_total)::DECIMAL(22,2) AS difference, issue
FROM j WHERE issue IS NOT NULL
