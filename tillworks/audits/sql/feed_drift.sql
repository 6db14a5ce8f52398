WITH
    recent AS (
        WITH
            raw_customers AS (
                SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at)
                FROM customer_updates WHERE NOT is_deleted
            ),
            raw_products AS (
                SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at)
                FROM product_updates WHERE NOT is_deleted
            ),
            raw_orders AS (
                SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at)
                FROM order_updates WHERE NOT is_deleted
            ),
            raw_order_items AS (
                SELECT * EXCLUDE (update_id, is_deleted, changed_at, received_at)
                FROM item_updates WHERE NOT is_deleted
            )
        FROM ${defect_counts}
    ),
    rates AS (
        SELECT
            table_name, column_name, defect,
            b.defects / b.n AS baseline_rate,
            r.defects / r.n AS recent_rate,
            (b.defects + r.defects) / (b.n + r.n) AS pooled,
            (recent_rate - baseline_rate) / nullif(sqrt(pooled * (1 - pooled) * (1 / b.n + 1 / r.n)), 0) AS z_score
        FROM ${defect_counts} AS b JOIN recent AS r USING (table_name, column_name, defect)
    )
SELECT * EXCLUDE (pooled), coalesce(abs(z_score) > 4, false) AS drifted FROM rates
