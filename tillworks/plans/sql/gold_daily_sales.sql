SELECT
    order_date,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items_sold,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM ${exact_lines}
WHERE order_date IS NOT NULL
GROUP BY ALL
ORDER BY order_date
