-- Periods between the changes of ZIP prefix in each person's successive orders.
WITH stays AS (
    SELECT customer_unique_id, order_purchase_timestamp AS valid_from, min(customer_zip_code_prefix) AS zip
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL AND customer_zip_code_prefix IS NOT NULL
    GROUP BY ALL),
moved AS (
    SELECT * FROM stays
    QUALIFY zip IS DISTINCT FROM lag(zip) OVER (PARTITION BY customer_unique_id ORDER BY valid_from))
SELECT customer_unique_id, zip AS customer_zip_code_prefix, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_unique_id ORDER BY valid_from) AS valid_to
FROM moved
