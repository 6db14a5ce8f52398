WITH order_rows AS (SELECT *, status AS raw_value FROM raw_orders)
SELECT order_id, raw_value, status AS clean_value FROM ${standardized_orders}
