-- Item lines copied unchanged.
SELECT * FROM order_items
