-- Every raw row as a list of texts, and a weightless row per table so that none is absent.
WITH
    layouts (table_name, column_names) AS (
        VALUES
            (
                'raw_customers',
                ['customer_id', 'customer_name', 'email', 'phone', 'city', 'country', 'signup_date', 'age']
            ),
            ('raw_products', ['product_id', 'product_name', 'category', 'price', 'stock_quantity']),
            ('raw_orders', ['order_id', 'customer_id', 'order_date', 'status', 'payment_method', 'shipping_city']),
            ('raw_order_items', ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price'])
    ),
    records (table_name, cells, weight) AS (
        SELECT 'raw_customers', [customer_id, customer_name, email, phone, city, country, signup_date, age::VARCHAR], 1
        FROM raw_customers
        UNION ALL
        SELECT 'raw_products', [product_id, product_name, category, price, stock_quantity], 1 FROM raw_products
        UNION ALL
        SELECT 'raw_orders', [order_id, customer_id, order_date, status, payment_method, shipping_city], 1
        FROM raw_orders
        UNION ALL
        SELECT 'raw_order_items', [order_item_id, order_id, product_id, quantity::VARCHAR, unit_price], 1
        FROM raw_order_items
        UNION ALL
        SELECT table_name, [], 0 FROM layouts
    )
SELECT * FROM records JOIN layouts USING (table_name)
