WITH
    next_orders AS (SELECT * EXCLUDE (update_id) FROM ${updated_orders}),
    next_items AS (SELECT * EXCLUDE (update_id) FROM ${updated_items}),
    restated AS (
        WITH raw_orders AS (FROM next_orders), raw_order_items AS (FROM next_items) FROM ${gold_daily_sales}
    )
SELECT
    order_date, n.total_orders, n.total_items_sold, n.total_revenue,
    CASE
        WHEN o.total_orders IS NULL THEN 'added'
        WHEN n.total_orders IS NULL THEN 'removed'
        WHEN o IS DISTINCT FROM n THEN 'changed'
        ELSE 'unchanged'
    END AS change_type
FROM ${gold_daily_sales} AS o FULL JOIN restated AS n USING (order_date)
