WITH accounts AS (
    SELECT
        customer_id, signup_date, country,
        min(order_date - signup_date) FILTER (order_date >= signup_date) AS waited
    FROM ${silver_customers} LEFT JOIN ${order_totals} USING (customer_id)
    WHERE signup_date IS NOT NULL
    GROUP BY customer_id, signup_date, country
)
SELECT
    date_trunc('month', signup_date)::DATE AS signup_month,
    country,
    count(*) AS customers,
    count(waited) AS buyers,
    count(*) FILTER (waited <= 30) AS buyers_30d,
    avg(waited) AS mean_days_to_purchase
FROM accounts
GROUP BY ALL
