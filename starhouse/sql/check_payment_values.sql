-- Payments of zero or less whose type is known and not exempt.
SELECT * FROM order_payments
WHERE payment_value <= 0 AND payment_type IS NOT NULL AND payment_type NOT IN ('voucher', 'not_defined')
