WITH item_rows AS (
    SELECT * FROM raw_order_items
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY order_id, product_id, quantity, unit_price) = 1
)
SELECT * FROM ${standardized_items}
