-- Missing review scores take the table-wide median score, rounded half away from zero.
WITH m AS (SELECT median(review_score::DOUBLE) AS m FROM order_reviews)
SELECT review_id, order_id, coalesce(review_score, CAST(round(m.m) AS INTEGER)) AS review_score
FROM order_reviews, m
