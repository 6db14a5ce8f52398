SELECT
    order_item_id, order_id, product_id, customer_id, order_date,
    date_trunc('month', order_date)::DATE AS order_month,
    status, payment_method, shipping_city, category, country, quantity, unit_price,
    price AS catalog_price,
    quantity * unit_price AS line_revenue
FROM ${silver_order_items}
JOIN ${silver_orders} USING (order_id)
JOIN ${silver_products} USING (product_id)
JOIN ${silver_customers} USING (customer_id)
