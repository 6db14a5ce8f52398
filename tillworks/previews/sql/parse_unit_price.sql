WITH item_rows AS (SELECT *, unit_price AS raw_value FROM raw_order_items)
SELECT order_item_id, raw_value, unit_price AS clean_value FROM ${standardized_items}
