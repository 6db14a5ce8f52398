WITH repeated AS (
    SELECT table_name, column_names, cells[1] AS record_id, count(*) AS row_count, list(DISTINCT cells) AS variants
    FROM ${raw_records}
    WHERE cells[1] IS NOT NULL
    GROUP BY ALL
    HAVING count(*) > 1
)
SELECT
    table_name,
    record_id,
    row_count,
    len(variants) AS distinct_rows,
    nullif(array_to_string([
        column_names[i] FOR i IN range(1, len(column_names) + 1)
        IF len([v FOR v IN variants IF v[i] IS DISTINCT FROM variants[1][i]]) > 0
    ], ','), '') AS differing_columns
FROM repeated
