WITH
    next_customers AS (SELECT * EXCLUDE (update_id) FROM ${updated_customers}),
    next_products AS (SELECT * EXCLUDE (update_id) FROM ${updated_products}),
    next_orders AS (SELECT * EXCLUDE (update_id) FROM ${updated_orders}),
    next_items AS (SELECT * EXCLUDE (update_id) FROM ${updated_items}),
    next_cells AS (
        WITH
            raw_customers AS (FROM next_customers),
            raw_products AS (FROM next_products),
            raw_orders AS (FROM next_orders),
            raw_order_items AS (FROM next_items)
        FROM ${clean_cells}
    ),
    compared AS (
        SELECT
            table_name,
            CASE
                WHEN count(o.column_name) = 0 THEN 'added'
                WHEN count(n.column_name) = 0 THEN 'removed'
                WHEN bool_or(o.cell IS DISTINCT FROM n.cell) THEN 'changed'
                ELSE 'unchanged'
            END AS change_type,
            string_agg(o.column_name, ',' ORDER BY place)
                FILTER (o.column_name = n.column_name AND o.cell IS DISTINCT FROM n.cell) AS changed_columns
        FROM ${clean_cells} AS o FULL JOIN next_cells AS n USING (table_name, record_id, place)
        GROUP BY table_name, record_id
    )
SELECT *, count(*) AS records FROM compared GROUP BY ALL
