-- Payments with the current day at midnight as load date.
SELECT *, CAST(current_date AS TIMESTAMP) AS payments_created_date FROM order_payments
