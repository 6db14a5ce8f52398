WITH
    arrivals (table_name, id, changed, received) AS (
        SELECT 'customer_updates', customer_id, epoch_us(changed_at), epoch_us(received_at) FROM customer_updates
        UNION ALL SELECT 'product_updates', product_id, epoch_us(changed_at), epoch_us(received_at) FROM product_updates
        UNION ALL SELECT 'order_updates', order_id, epoch_us(changed_at), epoch_us(received_at) FROM order_updates
        UNION ALL SELECT 'item_updates', order_item_id, epoch_us(changed_at), epoch_us(received_at) FROM item_updates
    ),
    compared AS (
        SELECT
            *,
            max(changed) OVER (
                PARTITION BY table_name, id ORDER BY received RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS newest_before
        FROM arrivals
    )
SELECT
    table_name,
    make_timestamp(received)::DATE AS received_date,
    count(*) AS row_count,
    count(*) FILTER (changed IS NULL) AS untimed_rows,
    count(*) FILTER (received - changed > 86400e6) AS late_rows,
    count(*) FILTER (id IS NOT NULL AND newest_before > changed) AS overtaken_rows,
    max(received - changed) / 1e6 AS max_delay_seconds
FROM compared
GROUP BY ALL
