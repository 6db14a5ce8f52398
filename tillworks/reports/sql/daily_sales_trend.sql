WITH daily AS (
    SELECT category, order_date, sum(amount) AS amount FROM ${exact_lines} WHERE order_date IS NOT NULL GROUP BY ALL
)
SELECT
    today.category,
    today.order_date,
    round(today.amount, 2)::DOUBLE AS revenue,
    round(sum(past.amount) FILTER (today.order_date - past.order_date < 7), 2)::DOUBLE AS revenue_7d,
    round(sum(past.amount) FILTER (today.order_date - past.order_date < 28), 2)::DOUBLE AS revenue_28d,
    round(sum(past.amount) FILTER (year(today.order_date) = year(past.order_date)), 2)::DOUBLE AS revenue_ytd,
    round(sum(past.amount) FILTER (today.order_date - past.order_date = 364), 2)::DOUBLE AS revenue_year_ago
FROM daily AS today
JOIN daily AS past ON past.category = today.category AND past.order_date <= today.order_date
GROUP BY ALL
