-- levenshtein counts bytes, so each pair's characters are first renamed to single bytes.
WITH
    listings AS (
        SELECT product_id, category, lower(product_name) AS name FROM ${silver_products} WHERE product_name <> ''
    ),
    pairs AS (
        SELECT
            a.product_id AS product_id_a, b.product_id AS product_id_b, a.name AS name_a, b.name AS name_b,
            array_to_string(list_distinct(split(a.name || b.name, '')), '') AS used
        FROM listings AS a
        JOIN listings AS b ON a.category = b.category AND a.product_id < b.product_id
        WHERE CASE WHEN abs(length(a.name) - length(b.name)) <= 2 THEN levenshtein(a.name, b.name) <= 8 END
    ),
    alphabet AS (SELECT string_agg(chr(code::INTEGER), '') AS bytes FROM range(1, 128) AS r (code))
SELECT
    product_id_a, product_id_b,
    levenshtein(translate(name_a, used, bytes), translate(name_b, used, bytes))::INTEGER AS distance
FROM pairs, alphabet
WHERE distance <= 2
