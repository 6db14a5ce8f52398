WITH order_rows AS (SELECT *, order_date AS raw_value FROM raw_orders)
SELECT order_id, raw_value, order_date AS clean_value FROM ${standardized_orders}
