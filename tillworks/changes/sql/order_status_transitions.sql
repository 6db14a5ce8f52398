WITH
    reports AS (
        SELECT * FROM ${standardized_order_updates}
        WHERE NOT is_deleted AND order_id IS NOT NULL AND changed_at IS NOT NULL AND status IS NOT NULL
        QUALIFY update_id = max(update_id) OVER (PARTITION BY order_id, changed_at)
    ),
    stays AS (
        SELECT * FROM reports
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY changed_at)
    ),
    steps AS (
        SELECT
            status AS from_status,
            lead(status) OVER in_time AS to_status,
            (epoch_us(lead(changed_at) OVER in_time) - epoch_us(changed_at)) / 3600e6 AS lasted
        FROM stays
        WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at)
    )
SELECT from_status, to_status, count(*) AS transitions, avg(lasted) AS mean_hours, max(lasted) AS max_hours
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
