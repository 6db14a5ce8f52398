WITH sold AS ${order_lines}
SELECT
    'customer' AS entity,
    customer_id AS record_id,
    (SELECT count(*) FROM raw_orders AS r WHERE r.customer_id = c.customer_id) AS raw_references
FROM ${silver_customers} AS c ANTI JOIN sold USING (customer_id)
UNION ALL
SELECT 'order', order_id, (SELECT count(*) FROM raw_order_items AS r WHERE r.order_id = o.order_id)
FROM ${silver_orders} AS o ANTI JOIN sold USING (order_id)
UNION ALL
SELECT 'product', product_id, (SELECT count(*) FROM raw_order_items AS r WHERE r.product_id = p.product_id)
FROM ${silver_products} AS p ANTI JOIN sold USING (product_id)
