WITH order_rows AS (SELECT *, payment_method AS raw_value FROM raw_orders)
SELECT order_id, raw_value, payment_method AS clean_value FROM ${standardized_orders}
