WITH
    customer_rows AS (SELECT *, country AS raw_country, city AS raw_city FROM raw_customers),
    product_rows AS (SELECT *, category AS raw_category FROM raw_products),
    order_rows AS (
        SELECT *, status AS raw_status, payment_method AS raw_payment, shipping_city AS raw_city FROM raw_orders
    ),
    mapped (column_name, raw_value, clean_value) AS (
        SELECT 'country', raw_country, country FROM ${standardized_customers}
        UNION ALL SELECT 'city', raw_city, city FROM ${standardized_customers}
        UNION ALL SELECT 'category', raw_category, category FROM ${standardized_products}
        UNION ALL SELECT 'status', raw_status, status FROM ${standardized_orders}
        UNION ALL SELECT 'payment_method', raw_payment, payment_method FROM ${standardized_orders}
        UNION ALL SELECT 'shipping_city', raw_city, shipping_city FROM ${standardized_orders}
    )
SELECT *, count(*) OVER (PARTITION BY column_name, clean_value) AS spellings
FROM (SELECT *, count(*) AS row_count FROM mapped WHERE raw_value IS NOT NULL GROUP BY ALL)
