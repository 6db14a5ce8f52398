WITH
    written (column_name, cell, is_whole) AS (
        SELECT 'age', age::VARCHAR, true FROM raw_customers
        UNION ALL SELECT 'price', regexp_replace(price, '[$[:space:]]', '', 'g'), false FROM raw_products
        UNION ALL SELECT 'stock_quantity', stock_quantity, true FROM raw_products
        UNION ALL SELECT 'quantity', quantity::VARCHAR, true FROM raw_order_items
        UNION ALL SELECT 'unit_price', unit_price, false FROM raw_order_items
    ),
    parsed AS (
        SELECT
            *,
            CASE
                WHEN is_whole AND regexp_full_match(cell, '[[:space:]]*[+-]?\d+[[:space:]]*')
                THEN try_cast(cell AS INTEGER)
                WHEN NOT is_whole AND isfinite(try_cast(cell AS DOUBLE))
                    AND regexp_full_match(cell, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
                THEN try_cast(cell AS DOUBLE)
            END AS number
        FROM written
    )
SELECT
    column_name,
    CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN number IS NULL THEN 'unparsed'
        WHEN number < 0 THEN 'negative'
        WHEN number = 0 THEN 'zero'
        WHEN column_name = 'age' AND number > 120 THEN 'too_large'
        ELSE 'positive'
    END AS outcome,
    count(*) AS row_count,
    min(number) AS min_value,
    max(number) AS max_value
FROM parsed
GROUP BY ALL
