-- Per payment type: payment rows, distinct orders, total value and share of all payment value.
WITH t AS (SELECT sum(payment_value) AS total FROM order_payments)
SELECT payment_type, count(*)::BIGINT AS payments, count(DISTINCT order_id)::BIGINT AS orders,
       sum(payment_value)::DECIMAL(20,2) AS value,
       CASE WHEN t.total <> 0 THEN sum(payment_value)::DOUBLE / t.total::DOUBLE END AS value_share
FROM order_payments, t GROUP BY payment_type, t.total
