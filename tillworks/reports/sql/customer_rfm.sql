WITH measures AS (
    SELECT
        customer_id,
        (DATE '2025-12-31' - max(order_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        sum(revenue::DECIMAL(26, 2))::DOUBLE AS monetary
    FROM ${order_totals}
    WHERE order_date <= DATE '2025-12-31'
    GROUP BY customer_id
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM measures
