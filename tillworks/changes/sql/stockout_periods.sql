WITH
    turns AS (
        SELECT product_id, changed_at, coalesce(NOT is_deleted AND stock_quantity = 0, false) AS is_out
        FROM ${product_states}
        QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
    ),
    periods AS (
        SELECT
            product_id,
            (count(*) FILTER (is_out) OVER in_time)::INTEGER AS period_no,
            changed_at AS out_from,
            lead(changed_at) OVER in_time AS out_until
        FROM turns
        WINDOW in_time AS (PARTITION BY product_id ORDER BY changed_at NULLS FIRST)
        QUALIFY is_out
    )
SELECT p.*, count(quantity) AS items_ordered, coalesce(sum(quantity), 0)::BIGINT AS units_ordered
FROM periods AS p
LEFT JOIN ${ordered_units} AS i
    ON i.product_id = p.product_id
    AND i.changed_at >= coalesce(out_from, '-infinity')
    AND i.changed_at < coalesce(out_until, 'infinity')
GROUP BY ALL
