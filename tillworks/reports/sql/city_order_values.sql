SELECT
    shipping_city,
    count(*) AS total_orders,
    count(DISTINCT customer_id) AS total_customers,
    avg(revenue) AS mean_value,
    list(revenue ORDER BY revenue)[(count(*) + 1) // 2] AS median_value,
    list(revenue ORDER BY revenue)[(9 * count(*) + 9) // 10] AS p90_value,
    max(revenue) AS max_value
FROM ${order_totals}
GROUP BY shipping_city
