WITH entries AS ${silver_quarantine}
SELECT
    'silver_customers' AS table_name,
    count(*) AS row_count,
    (SELECT count(*) FROM raw_customers) AS source_row_count,
    0::BIGINT AS quarantine_entries
FROM ${silver_customers}
UNION ALL
SELECT 'silver_products', count(*), (SELECT count(*) FROM raw_products), 0 FROM ${silver_products}
UNION ALL
SELECT
    'silver_orders',
    count(*),
    (SELECT count(*) FROM raw_orders),
    (SELECT count(*) FROM entries WHERE source_table = 'bronze_orders')
FROM ${silver_orders}
UNION ALL
SELECT
    'silver_order_items',
    count(*),
    (SELECT count(*) FROM raw_order_items),
    (SELECT count(*) FROM entries WHERE source_table = 'bronze_order_items')
FROM ${silver_order_items}
UNION ALL
SELECT 'silver_quarantine', count(*), NULL, NULL FROM entries
