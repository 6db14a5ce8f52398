WITH
    judged_survivors AS (
        WITH
            products AS ${surviving_products},
            placed AS ${surviving_orders},
            items AS ${surviving_items}
        FROM ${first_faults}
    ),
    judged_rows AS (
        WITH
            products AS (WITH product_rows AS (FROM raw_products) FROM ${standardized_products}),
            placed AS (FROM raw_orders),
            items AS (WITH item_rows AS (FROM raw_order_items) FROM ${standardized_items})
        FROM ${first_faults}
    )
SELECT table_name, record_id, survivor.fault AS survivor_fault, count(*) AS valid_rows
FROM judged_survivors AS survivor JOIN judged_rows AS other USING (table_name, record_id)
WHERE survivor.fault IS NOT NULL AND other.fault IS NULL
GROUP BY ALL
