WITH gaps AS (
    SELECT
        product_id,
        (order_date - lag(order_date) OVER (PARTITION BY customer_id, product_id ORDER BY order_date))::INTEGER AS days
    FROM ${order_lines}
    QUALIFY days > 0
)
SELECT
    product_id,
    count(*) AS repeat_purchases,
    quantile_disc(days, 0.25) AS early_days,
    quantile_disc(days, 0.5) AS median_days,
    quantile_disc(days, 0.75) AS late_days
FROM gaps
GROUP BY product_id
