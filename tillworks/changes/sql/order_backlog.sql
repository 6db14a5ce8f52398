-- Every order's status at the close of every day, set beside that of the day before.
WITH
    changes AS (
        SELECT order_id, (changed_at AT TIME ZONE 'UTC')::DATE AS day, if(is_deleted, NULL, status) AS state
        FROM ${standardized_order_updates}
        WHERE order_id IS NOT NULL AND changed_at IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY order_id, day ORDER BY changed_at DESC, update_id DESC) = 1
    ),
    states AS (FROM changes UNION ALL SELECT order_id, DATE '-infinity', status FROM ${surviving_orders}),
    days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM changes),
    calendar AS (SELECT DISTINCT order_id, days.day FROM states, days),
    closes AS (
        SELECT c.day, t.state AS today, y.state AS yesterday
        FROM calendar AS c
        ASOF LEFT JOIN states AS t ON t.order_id = c.order_id AND c.day >= t.day
        ASOF LEFT JOIN states AS y ON y.order_id = c.order_id AND c.day > y.day
    )
SELECT
    day, status,
    count(*) FILTER (today = status AND yesterday IS DISTINCT FROM status) AS entered,
    count(*) FILTER (yesterday = status AND today IS DISTINCT FROM status) AS exited,
    count(*) FILTER (today = status) AS orders_at_close
FROM closes, (SELECT DISTINCT state AS status FROM states WHERE state IS NOT NULL)
GROUP BY ALL
