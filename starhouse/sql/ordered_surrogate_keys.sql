-- Item lines numbered 1..N in (order_id, order_item_id) order, ties by the other columns.
SELECT CAST(row_number() OVER (ORDER BY order_id NULLS LAST, order_item_id NULLS LAST, product_id NULLS LAST,
            seller_id NULLS LAST, shipping_limit_date NULLS LAST, price NULLS LAST, freight_value NULLS LAST) AS BIGINT) AS line_key,
       *
FROM order_items
