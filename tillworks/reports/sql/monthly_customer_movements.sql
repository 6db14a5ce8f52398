WITH
    active AS (
        SELECT DISTINCT
            customer_id, order_month, order_month = min(order_month) OVER (PARTITION BY customer_id) AS is_new
        FROM ${order_totals}
        WHERE order_month IS NOT NULL
    ),
    active_before AS (
        SELECT customer_id, (order_month + INTERVAL 1 MONTH)::DATE AS order_month, true AS was_active FROM active
    )
SELECT
    order_month,
    count(*) FILTER (is_new) AS new_customers,
    count(*) FILTER (NOT is_new AND was_active) AS retained_customers,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS reactivated_customers,
    count(*) FILTER (is_new IS NULL) AS lapsed_customers
FROM active FULL JOIN active_before USING (customer_id, order_month)
GROUP BY ALL
