-- Review texts and translation names with leading or trailing U+0020 spaces.
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, review_id AS record_id, review_comment_title AS value
FROM order_reviews WHERE trim(review_comment_title, ' ') <> review_comment_title
UNION ALL SELECT 'order_reviews', 'review_comment_message', review_id, review_comment_message
FROM order_reviews WHERE trim(review_comment_message, ' ') <> review_comment_message
UNION ALL SELECT 'category_translation', 'product_category_name', product_category_name, product_category_name
FROM category_translation WHERE trim(product_category_name, ' ') <> product_category_name
UNION ALL SELECT 'category_translation', 'product_category_name_english', product_category_name, product_category_name_english
FROM category_translation WHERE trim(product_category_name_english, ' ') <> product_category_name_english
