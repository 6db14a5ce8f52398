WITH
    expected AS (SELECT ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'] AS wanted),
    counted AS (
        SELECT
            file_name,
            coalesce(max(len([n FOR n IN wanted IF NOT list_contains(header_names, n)])) FILTER (is_header), 5)::INTEGER
                AS missing_columns,
            coalesce(max(len([n FOR n IN header_names IF NOT list_contains(wanted, n)])), 0)::INTEGER AS extra_columns,
            count(*) FILTER (NOT is_header) AS data_lines,
            count(*) FILTER (is_header IS NULL) AS blank_lines,
            count(*) FILTER (len(fields) < len(header_names)) AS short_lines,
            count(*) FILTER (len(fields) > len(header_names)) AS long_lines,
            count(*) FILTER (NOT is_header AND filled.line_text = header_text) AS repeated_headers
        FROM item_csv_lines LEFT JOIN ${split_item_lines} AS filled USING (file_name, line_no), expected
        GROUP BY file_name
    )
SELECT *, missing_columns + short_lines + long_lines + repeated_headers = 0 AS accepted FROM counted
