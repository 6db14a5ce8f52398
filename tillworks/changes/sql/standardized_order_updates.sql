WITH order_rows AS (FROM order_updates)
SELECT *, epoch_us(received_at) - epoch_us(changed_at) <= 86400e6 AS on_time FROM ${standardized_orders}
