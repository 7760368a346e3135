-- One keyed row per observed purchase date with its date attributes.
SELECT CAST(row_number() OVER (ORDER BY d NULLS LAST) AS BIGINT) AS date_key, d AS date_ymd,
       CAST(year(d) AS INTEGER) AS date_year, CAST(month(d) AS INTEGER) AS date_month,
       CAST(day(d) AS INTEGER) AS date_day, rpad(monthname(d), 9, ' ') AS month_name,
       rpad(dayname(d), 9, ' ') AS date_weekday, CAST(isodow(d) AS INTEGER) AS weekday_iso_number,
       CAST(week(d) AS INTEGER) AS week_of_year, CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST(quarter(d) AS INTEGER) AS quarter, isodow(d) >= 6 AS is_weekend,
       CASE WHEN d IS NOT NULL THEN false END AS is_holiday,
       strftime(d, '%Y%m%d') AS yyyymmdd, strftime(d, '%Y%m') AS yyyymm, strftime(d, '%Y-%m-%d') AS iso_date
FROM (SELECT DISTINCT CAST(order_purchase_timestamp AS DATE) AS d FROM shop_orders)
