-- The lines that are not blank, with their fields and the header of their file.
WITH split_lines AS (
    SELECT
        file_name, line_no, line_text,
        [
            CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS fields
    FROM item_csv_lines
    WHERE trim(line_text, ' ') <> ''
)
SELECT
    *,
    row_number() OVER in_file = 1 AS is_header,
    first(line_text) OVER in_file AS header_text,
    first([lower(f) FOR f IN fields]) OVER in_file AS header_names
FROM split_lines
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
