WITH
    daily AS (
        SELECT category, order_date, count(DISTINCT order_id) AS demand
        FROM ${order_lines}
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    ),
    tested AS (SELECT DISTINCT category, order_date + 7 * w::INTEGER AS order_date FROM daily, range(1, 9) AS r (w)),
    baselines AS (
        SELECT looked_at.category, looked_at.order_date, median(coalesce(demand, 0))::DOUBLE AS baseline
        FROM (SELECT *, order_date - 7 * w::INTEGER AS earlier FROM tested, range(1, 9) AS r (w)) AS looked_at
        LEFT JOIN daily ON daily.category = looked_at.category AND daily.order_date = earlier
        GROUP BY ALL
    )
SELECT
    category, order_date,
    coalesce(demand, 0) AS total_orders,
    baseline,
    if(total_orders > baseline, 'spike', 'drop') AS direction
FROM baselines LEFT JOIN daily USING (category, order_date)
WHERE order_date <= DATE '2025-12-31' AND baseline > 0 AND abs(total_orders - baseline) > 3 * sqrt(baseline + 1)
