WITH product_rows AS (SELECT *, stock_quantity AS raw_value FROM raw_products)
SELECT product_id, raw_value, stock_quantity AS clean_value FROM ${standardized_products}
