-- Zero instalments become one; non-positive sequence numbers are flagged.
SELECT order_id, payment_sequential, payment_type,
       CASE WHEN payment_installments = 0 THEN 1 ELSE payment_installments END AS payment_installments,
       payment_value,
       payment_sequential <= 0 AS bad_sequence
FROM order_payments
