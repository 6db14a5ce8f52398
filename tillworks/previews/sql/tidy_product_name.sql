WITH product_rows AS (SELECT *, product_name AS raw_value FROM raw_products)
SELECT product_id, raw_value, product_name AS clean_value FROM ${standardized_products}
