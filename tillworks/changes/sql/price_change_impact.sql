WITH steps AS (
    SELECT
        product_id,
        changed_at AS repriced_at,
        lag(valid_price) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST) AS old_price,
        valid_price AS new_price
    FROM (SELECT *, CASE WHEN price > 0 AND NOT is_deleted THEN price END AS valid_price FROM ${product_states})
    QUALIFY old_price <> new_price
),
watched AS (SELECT min(received_at) AS since, max(received_at) AS until FROM item_updates),
spans AS (
    SELECT *, repriced_at - INTERVAL 72 HOURS AS opens, repriced_at + INTERVAL 72 HOURS AS closes FROM steps, watched
)
SELECT
    product_id, repriced_at, old_price, new_price,
    CASE WHEN bool_and(since <= opens AND repriced_at <= until) THEN
        coalesce(sum(quantity) FILTER (changed_at >= opens AND changed_at < repriced_at), 0)
    END::BIGINT AS units_before,
    CASE WHEN bool_and(since <= repriced_at AND closes <= until) THEN
        coalesce(sum(quantity) FILTER (changed_at >= repriced_at AND changed_at < closes), 0)
    END::BIGINT AS units_after
FROM spans LEFT JOIN ${ordered_units} USING (product_id)
GROUP BY ALL
