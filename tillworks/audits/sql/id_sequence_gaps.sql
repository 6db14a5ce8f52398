WITH
    mentions (table_name, id, delivered) AS (
        SELECT table_name, cells[1], true FROM ${raw_records}
        UNION ALL SELECT 'raw_customers', customer_id, false FROM raw_orders
        UNION ALL SELECT 'raw_orders', order_id, false FROM raw_order_items
        UNION ALL SELECT 'raw_products', product_id, false FROM raw_order_items
    ),
    numbers AS (
        SELECT *, regexp_extract(id, '[A-Z]*') AS prefix, try_cast(regexp_extract(id, '\d+') AS BIGINT) AS number
        FROM mentions
        WHERE regexp_full_match(id, '[A-Z]*\d{1,18}')
    ),
    gaps AS (
        SELECT
            table_name, prefix,
            lag(number) OVER (PARTITION BY table_name, prefix ORDER BY number) + 1 AS first_missing,
            number - 1 AS last_missing
        FROM numbers
        WHERE delivered
        QUALIFY first_missing <= last_missing
    )
SELECT g.*, count(number) AS raw_references
FROM gaps AS g
LEFT JOIN (FROM numbers WHERE NOT delivered) AS n
    ON n.table_name = g.table_name AND n.prefix = g.prefix AND number BETWEEN first_missing AND last_missing
GROUP BY ALL
