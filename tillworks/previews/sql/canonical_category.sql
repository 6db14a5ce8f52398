WITH product_rows AS (SELECT *, category AS raw_value FROM raw_products)
SELECT product_id, raw_value, category AS clean_value FROM ${standardized_products}
