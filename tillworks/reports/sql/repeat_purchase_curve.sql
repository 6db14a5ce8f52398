WITH
    visits AS (
        SELECT country, list(DISTINCT order_date ORDER BY order_date) AS dates
        FROM ${order_lines}
        WHERE order_date <= DATE '2025-12-31'
        GROUP BY customer_id, country
    ),
    waits AS (
        SELECT country, (coalesce(dates[2], DATE '2025-12-31') - dates[1])::INTEGER AS days, len(dates) > 1 AS came_back
        FROM visits
    ),
    steps AS (
        SELECT DISTINCT
            country, days,
            count(*) OVER (PARTITION BY country ORDER BY days DESC) AS waiting,
            count(*) FILTER (came_back) OVER (PARTITION BY country, days) AS repeat_buyers
        FROM waits
    )
SELECT *, 1 - product(1 - repeat_buyers / waiting) OVER (PARTITION BY country ORDER BY days) AS repeat_share
FROM steps
WHERE repeat_buyers > 0
