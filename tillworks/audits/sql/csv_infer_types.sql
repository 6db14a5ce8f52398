WITH cells AS (
    SELECT file_name, is_header, unnest(fields) AS field, generate_subscripts(fields, 1)::INTEGER AS column_no
    FROM ${split_item_lines}
)
SELECT
    file_name,
    column_no,
    nullif(h.field, '') AS column_name,
    count(v.field) AS value_count,
    CASE
        WHEN count(v.field) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(v.field, '[+-]?\d+') AND try_cast(v.field AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and(regexp_full_match(v.field, '[+-]?\d+') AND try_cast(v.field AS BIGINT) IS NOT NULL) THEN 'bigint'
        WHEN bool_and(regexp_full_match(v.field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM (SELECT * FROM cells WHERE is_header) AS h
LEFT JOIN (SELECT * FROM cells WHERE NOT is_header AND field <> '') AS v USING (file_name, column_no)
GROUP BY file_name, column_no, h.field
