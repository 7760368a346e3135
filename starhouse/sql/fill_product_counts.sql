-- Missing name length, description length and photo count become 0.
SELECT product_id,
       coalesce(product_name_length, 0) AS product_name_length,
       coalesce(product_description_length, 0) AS product_description_length,
       coalesce(product_photos_qty, 0) AS product_photos_qty
FROM products
