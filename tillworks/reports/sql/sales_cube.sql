SELECT
    grouping(order_month, category, country)::INTEGER AS rolled_up,
    order_month, category, country,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM ${exact_lines}
GROUP BY CUBE (order_month, category, country)
HAVING count(*) > 0
