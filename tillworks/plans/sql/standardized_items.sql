-- The rows of item_rows, which the including statement defines, with clean values.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(unit_price, '[[:space:]]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[[:space:]]*')
            AND isfinite(try_cast(unit_price AS DOUBLE))
            AND try_cast(unit_price AS DOUBLE) >= 0
        THEN try_cast(unit_price AS DOUBLE)
    END AS unit_price
)
FROM item_rows
