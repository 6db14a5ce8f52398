WITH
    next_customers AS (SELECT * EXCLUDE (update_id) FROM ${updated_customers}),
    next_products AS (SELECT * EXCLUDE (update_id) FROM ${updated_products}),
    next_orders AS (SELECT * EXCLUDE (update_id) FROM ${updated_orders}),
    next_items AS (SELECT * EXCLUDE (update_id) FROM ${updated_items}),
    rebuilt AS (
        WITH
            raw_customers AS (FROM next_customers),
            raw_products AS (FROM next_products),
            raw_orders AS (FROM next_orders),
            raw_order_items AS (FROM next_items)
        FROM ${gold_customer_sales}
    )
SELECT
    coalesce(n.customer_id, o.customer_id) AS customer_id,
    CASE WHEN o.customer_id IS NULL THEN 'added' WHEN n.customer_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    n.* EXCLUDE (customer_id)
FROM ${gold_customer_sales} AS o FULL JOIN rebuilt AS n ON n.customer_id = o.customer_id
WHERE o IS DISTINCT FROM n
