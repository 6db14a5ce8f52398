SELECT * FROM raw_order_items WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL
