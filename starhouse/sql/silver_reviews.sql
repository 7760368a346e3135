-- Reviews with missing scores set to the overall median and missing comments labelled.
WITH m AS (SELECT median(review_score::DOUBLE) AS m FROM order_reviews)
SELECT review_id, order_id, coalesce(review_score, CAST(round(m.m) AS INTEGER)) AS review_score,
       trim(coalesce(review_comment_title, 'n/a'), ' ') AS review_comment_title,
       trim(coalesce(review_comment_message, 'n/a'), ' ') AS review_comment_message,
       review_creation_date, review_answer_timestamp, TIMESTAMP '2024-01-15 00:00:00' AS review_created_date
FROM order_reviews, m
