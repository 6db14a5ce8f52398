-- The first fault, if any, of each row of products, placed and items, which the including statement defines.
SELECT
    'raw_products' AS table_name,
    product_id AS record_id,
    CASE WHEN coalesce(price, 0) <= 0 THEN 'bad_price' WHEN coalesce(category, '') = '' THEN 'no_category' END AS fault
FROM products
UNION ALL
SELECT
    'raw_orders',
    order_id,
    CASE WHEN customer_id IN (SELECT customer_id FROM raw_customers) THEN NULL ELSE 'invalid_customer_id' END
FROM placed
UNION ALL
SELECT
    'raw_order_items',
    order_item_id,
    CASE
        WHEN order_id IS NULL OR product_id IS NULL THEN 'null_reference'
        WHEN order_id NOT IN (SELECT order_id FROM ${silver_orders}) THEN 'invalid_order_id'
        WHEN product_id NOT IN (SELECT product_id FROM ${silver_products}) THEN 'invalid_product_id'
        WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
        WHEN unit_price IS NULL THEN 'bad_unit_price'
    END
FROM items
