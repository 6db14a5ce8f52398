WITH
    sampled AS (SELECT customer_id FROM ${silver_customers} WHERE sha256(customer_id)[1] IN ('0', '1')),
    their_orders AS (SELECT order_id FROM ${silver_orders} JOIN sampled USING (customer_id)),
    their_items AS (SELECT order_item_id, product_id FROM ${silver_order_items} JOIN their_orders USING (order_id))
SELECT 'silver_customers' AS table_name, customer_id AS record_id FROM sampled
UNION ALL SELECT 'silver_orders', order_id FROM their_orders
UNION ALL SELECT 'silver_order_items', order_item_id FROM their_items
UNION ALL SELECT DISTINCT 'silver_products', product_id FROM their_items
