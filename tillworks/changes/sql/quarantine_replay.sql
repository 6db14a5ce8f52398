WITH
    next_customers AS (SELECT * EXCLUDE (update_id) FROM ${updated_customers}),
    next_products AS (SELECT * EXCLUDE (update_id) FROM ${updated_products}),
    next_orders AS (SELECT * EXCLUDE (update_id) FROM ${updated_orders}),
    parents (reason, id) AS (
        WITH
            raw_customers AS (FROM next_customers),
            raw_products AS (FROM next_products),
            raw_orders AS (FROM next_orders)
        SELECT 'invalid_customer_id', customer_id FROM ${silver_customers}
        UNION ALL SELECT 'invalid_order_id', order_id FROM ${silver_orders}
        UNION ALL SELECT 'invalid_product_id', product_id FROM ${silver_products}
    )
SELECT entries.*, id IS NOT NULL AS resolved
FROM ${silver_quarantine} AS entries LEFT JOIN parents ON reason = rejection_reason AND id = related_id
