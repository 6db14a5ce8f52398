WITH order_rows AS (SELECT *, shipping_city AS raw_value FROM raw_orders)
SELECT order_id, raw_value, shipping_city AS clean_value FROM ${standardized_orders}
