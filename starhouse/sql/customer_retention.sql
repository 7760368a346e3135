WITH bought AS (
    SELECT DISTINCT customer_unique_id AS person, date_trunc('month', order_purchase_timestamp)::DATE AS month
    FROM shop_orders JOIN customers USING (customer_id)
    WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT person, min(month) AS cohort_month FROM bought GROUP BY person),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month) AS months_after, count(*) AS buyers, cohort_size,
       count(*) / cohort_size AS share
FROM bought JOIN cohorts USING (person) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_after, cohort_size
