WITH product_rows AS (SELECT *, price AS raw_value FROM raw_products)
SELECT product_id, raw_value, price AS clean_value FROM ${standardized_products}
