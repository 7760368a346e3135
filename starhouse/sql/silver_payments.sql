-- Payments copied unchanged with the load date.
SELECT *, TIMESTAMP '2024-01-15 00:00:00' AS payments_created_date FROM order_payments
