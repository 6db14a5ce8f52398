SELECT
    order_id, customer_id, order_date, revenue,
    row_number() OVER history AS order_no,
    (order_date - lag(order_date) OVER history)::INTEGER AS days_since_previous,
    (sum(revenue::DECIMAL(26, 2)) OVER history)::DOUBLE AS spend_to_date
FROM ${order_totals}
WHERE order_date IS NOT NULL
WINDOW history AS (PARTITION BY customer_id ORDER BY order_date, order_id)
