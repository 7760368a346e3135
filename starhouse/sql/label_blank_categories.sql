-- Categories trimmed of U+0020 spaces; NULL or blank becomes 'n/a'.
SELECT product_id, coalesce(nullif(trim(product_category_name, ' '), ''), 'n/a') AS product_category_name
FROM products
