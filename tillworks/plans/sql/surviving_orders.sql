WITH order_rows AS (
    SELECT * FROM raw_orders
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY customer_id, order_date, status, payment_method, shipping_city
    ) = 1
)
SELECT * FROM ${standardized_orders}
