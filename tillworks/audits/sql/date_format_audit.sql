WITH
    customer_rows AS (SELECT *, signup_date AS written FROM raw_customers),
    order_rows AS (SELECT *, order_date AS written FROM raw_orders),
    dates (column_name, written, parsed) AS (
        SELECT 'signup_date', written, signup_date FROM ${standardized_customers}
        UNION ALL SELECT 'order_date', written, order_date FROM ${standardized_orders}
    )
SELECT
    column_name,
    CASE
        WHEN written IS NULL THEN 'missing'
        WHEN parsed IS NULL THEN 'unparsed'
        WHEN contains(written, '/') THEN 'M/d/yyyy'
        WHEN contains(written, '.') THEN 'd.M.yyyy'
        WHEN regexp_matches(written, '[A-Za-z]') THEN 'd-MMM-yyyy'
        ELSE 'yyyy-MM-dd'
    END AS layout,
    count(*) AS row_count,
    min(parsed) AS min_date,
    max(parsed) AS max_date,
    count(*) FILTER (regexp_matches(written, '[/.]') AND day(parsed) <= 12 AND day(parsed) <> month(parsed))
        AS ambiguous_rows
FROM dates
GROUP BY ALL
