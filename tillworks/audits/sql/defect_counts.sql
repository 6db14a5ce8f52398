-- Cleaning keeps null as null, so a column's unusable values are those that it has more raw than clean.
WITH
    customer_rows AS (FROM raw_customers),
    product_rows AS (FROM raw_products),
    order_rows AS (FROM raw_orders),
    item_rows AS (FROM raw_order_items),
    counts AS (
        SELECT 'raw_customers' AS table_name, true AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM customer_rows
        UNION ALL BY NAME
        SELECT 'raw_customers' AS table_name, false AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM ${standardized_customers}
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name, true AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM product_rows
        UNION ALL BY NAME
        SELECT 'raw_products' AS table_name, false AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM ${standardized_products}
        UNION ALL BY NAME
        SELECT 'raw_orders' AS table_name, true AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM order_rows
        UNION ALL BY NAME
        SELECT 'raw_orders' AS table_name, false AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM ${standardized_orders}
        UNION ALL BY NAME
        SELECT 'raw_order_items' AS table_name, true AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM item_rows
        UNION ALL BY NAME
        SELECT 'raw_order_items' AS table_name, false AS is_raw, count(*) AS n, count(COLUMNS(*))
        FROM ${standardized_items}
    ),
    filled AS (
        SELECT table_name, column_name, n, max(v) FILTER (is_raw) AS delivered, max(v) FILTER (NOT is_raw) AS usable
        FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, is_raw, n)) INTO NAME column_name VALUE v)
        GROUP BY ALL
    )
SELECT table_name, column_name, 'missing' AS defect, n - delivered AS defects, nullif(n, 0) AS n FROM filled
UNION ALL
SELECT table_name, column_name, 'unusable', delivered - usable, nullif(n, 0)
FROM filled
WHERE NOT ends_with(column_name, '_id')
