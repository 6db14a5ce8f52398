WITH
    dated AS (
        SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
        FROM ${exact_lines}
        WHERE order_month IS NOT NULL
    ),
    cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL)
SELECT
    cohort_month,
    date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM dated JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_size
