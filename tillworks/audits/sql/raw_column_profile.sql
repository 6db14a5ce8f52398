SELECT
    table_name,
    column_name,
    sum(weight)::BIGINT AS row_count,
    count(*) FILTER (cell IS NULL AND weight = 1) AS null_count,
    count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_count,
    count(*) FILTER (NOT regexp_full_match(cell, ' *') AND (cell LIKE ' %' OR cell LIKE '% ')) AS padded_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length
FROM (SELECT table_name, weight, unnest(column_names) AS column_name, unnest(cells) AS cell FROM ${raw_records})
GROUP BY ALL
