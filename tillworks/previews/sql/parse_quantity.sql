WITH item_rows AS (SELECT *, quantity AS raw_value FROM raw_order_items)
SELECT order_item_id, raw_value, quantity AS clean_value FROM ${standardized_items}
