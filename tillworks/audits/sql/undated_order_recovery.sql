WITH
    undated AS (
        SELECT order_id, round(sum(amount), 2)::DOUBLE AS revenue
        FROM ${exact_lines}
        WHERE order_date IS NULL
        GROUP BY order_id
    ),
    written AS (
        SELECT
            order_id,
            order_date AS written_date,
            regexp_replace(order_date, '[ T]\d\d?:\d\d.*|[[:space:]\xa0]', '', 'g') AS bare
        FROM raw_orders
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id, order_date) = 1
    )
SELECT
    order_id,
    written_date,
    CASE
        WHEN contains(bare, '0000') THEN NULL
        WHEN regexp_full_match(bare, '\d{4}[-/]\d\d?[-/]\d\d?') THEN try_strptime(bare, ['%Y-%m-%d', '%Y/%m/%d'])
        WHEN regexp_full_match(bare, '\d\d?([./]\d\d?[./]|-[A-Za-z]{3}-)\d{4}')
            THEN try_strptime(bare, ['%m/%d/%Y', '%d/%m/%Y', '%d.%m.%Y', '%d-%b-%Y'])
        WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d\d') THEN try_strptime(bare[:-3] || '20' || bare[-2:], '%m/%d/%Y')
    END::DATE AS proposed_date,
    revenue
FROM undated JOIN written USING (order_id)
