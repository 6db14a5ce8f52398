SELECT table_name, row_count, source_row_count FROM ${silver_transform}
UNION ALL SELECT 'bronze_customers', count(*), NULL FROM raw_customers
UNION ALL SELECT 'bronze_products', count(*), NULL FROM raw_products
UNION ALL SELECT 'bronze_orders', count(*), NULL FROM raw_orders
UNION ALL SELECT 'bronze_order_items', count(*), NULL FROM raw_order_items
UNION ALL SELECT 'gold_daily_sales', count(*), NULL FROM ${gold_daily_sales}
UNION ALL SELECT 'gold_product_sales', count(*), NULL FROM ${gold_product_sales}
UNION ALL SELECT 'gold_customer_sales', count(*), NULL FROM ${gold_customer_sales}
