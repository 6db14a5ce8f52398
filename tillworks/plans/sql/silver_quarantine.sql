SELECT
    order_id AS record_id,
    customer_id AS related_id,
    'invalid_customer_id' AS rejection_reason,
    'bronze_orders' AS source_table
FROM raw_orders ANTI JOIN ${silver_customers} USING (customer_id)
UNION ALL
SELECT order_item_id, order_id, 'invalid_order_id', 'bronze_order_items'
FROM raw_order_items ANTI JOIN ${silver_orders} USING (order_id)
WHERE order_id IS NOT NULL
UNION ALL
SELECT order_item_id, product_id, 'invalid_product_id', 'bronze_order_items'
FROM raw_order_items ANTI JOIN ${silver_products} USING (product_id)
WHERE product_id IS NOT NULL
