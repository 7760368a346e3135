-- Missing review title and message become 'n/a'; others are trimmed of U+0020 spaces.
SELECT review_id, order_id,
       trim(coalesce(review_comment_title, 'n/a'), ' ') AS review_comment_title,
       trim(coalesce(review_comment_message, 'n/a'), ' ') AS review_comment_message
FROM order_reviews
