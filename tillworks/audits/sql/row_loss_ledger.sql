WITH
    products AS ${surviving_products},
    placed AS ${surviving_orders},
    items AS ${surviving_items},
    outcomes (table_name, outcome) AS (
        SELECT table_name, CASE WHEN cells[1] IS NULL THEN 'null_key' ELSE 'duplicate' END
        FROM ${raw_records}
        WHERE weight = 1
        QUALIFY row_number() OVER (PARTITION BY table_name, cells[1]) > 1 OR cells[1] IS NULL
        UNION ALL
        SELECT 'raw_customers', 'kept' FROM ${silver_customers}
        UNION ALL
        SELECT table_name, coalesce(fault, 'kept') FROM ${first_faults}
    )
SELECT *, count(*) AS row_count FROM outcomes GROUP BY ALL
