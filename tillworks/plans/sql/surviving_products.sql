WITH product_rows AS (
    SELECT * FROM raw_products
    WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, price, stock_quantity) = 1
)
SELECT * FROM ${standardized_products}
