-- The rows of product_rows, which the including statement defines, with clean values.
SELECT * EXCLUDE (bare_price) REPLACE (
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(product_name, ' ')), ' ')], ' ') AS product_name,
    CASE
        WHEN lower(category) LIKE '%electronic%' THEN 'Electronics'
        WHEN lower(category) LIKE '%cloth%' THEN 'Clothing'
        WHEN lower(category) LIKE '%home%' OR lower(category) LIKE '%kitchen%' THEN 'Home & Kitchen'
        WHEN lower(category) LIKE '%book%' THEN 'Books'
        WHEN lower(category) LIKE '%toy%' THEN 'Toys'
        WHEN lower(category) LIKE '%sport%' THEN 'Sports'
        WHEN lower(category) LIKE '%beauty%' THEN 'Beauty'
        WHEN lower(category) LIKE '%grocery%' THEN 'Grocery'
        ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(category, ' ')), ' ')], ' ')
    END AS category,
    CASE
        WHEN regexp_full_match(bare_price, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(bare_price AS DOUBLE))
        THEN try_cast(bare_price AS DOUBLE)
    END AS price,
    CASE
        WHEN NOT regexp_full_match(stock_quantity, '[[:space:]]*[+-]?\d+[[:space:]]*') THEN NULL
        WHEN try_cast(stock_quantity AS INTEGER) < 0 THEN 0
        ELSE try_cast(stock_quantity AS INTEGER)
    END AS stock_quantity
)
FROM (SELECT *, regexp_replace(price, '[$[:space:]]', '', 'g') AS bare_price FROM product_rows)
