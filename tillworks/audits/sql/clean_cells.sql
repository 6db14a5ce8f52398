-- Every value of the four clean tables as text, with the name and position of its column.
SELECT
    'silver_customers' AS table_name,
    customer_id AS record_id,
    unnest(range(7)) AS place,
    unnest(['customer_name', 'email', 'phone', 'city', 'country', 'signup_date', 'age']) AS column_name,
    unnest([customer_name, email, phone, city, country, signup_date, age]) AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_customers})
UNION ALL
SELECT
    'silver_products' AS table_name,
    product_id AS record_id,
    unnest(range(4)) AS place,
    unnest(['product_name', 'category', 'price', 'stock_quantity']) AS column_name,
    unnest([product_name, category, price, stock_quantity]) AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_products})
UNION ALL
SELECT
    'silver_orders' AS table_name,
    order_id AS record_id,
    unnest(range(5)) AS place,
    unnest(['customer_id', 'order_date', 'status', 'payment_method', 'shipping_city']) AS column_name,
    unnest([customer_id, order_date, status, payment_method, shipping_city]) AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_orders})
UNION ALL
SELECT
    'silver_order_items' AS table_name,
    order_item_id AS record_id,
    unnest(range(4)) AS place,
    unnest(['order_id', 'product_id', 'quantity', 'unit_price']) AS column_name,
    unnest([order_id, product_id, quantity, unit_price]) AS cell
FROM (SELECT COLUMNS(*)::VARCHAR FROM ${silver_order_items})
