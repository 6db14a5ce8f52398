-- The ids of the first load are numbered first, then those that only the second one has.
WITH
    next_customers AS (SELECT * EXCLUDE (update_id) FROM ${updated_customers}),
    next_products AS (SELECT * EXCLUDE (update_id) FROM ${updated_products}),
    next_orders AS (SELECT * EXCLUDE (update_id) FROM ${updated_orders}),
    next_items AS (SELECT * EXCLUDE (update_id) FROM ${updated_items}),
    customer_loads AS (
        SELECT customer_id, 1 AS load_no FROM ${silver_customers}
        UNION ALL
        SELECT customer_id, 2 FROM (WITH raw_customers AS (FROM next_customers) FROM ${silver_customers})
    ),
    product_loads AS (
        SELECT product_id, 1 AS load_no FROM ${silver_products}
        UNION ALL
        SELECT product_id, 2 FROM (WITH raw_products AS (FROM next_products) FROM ${silver_products})
    ),
    customer_keys AS (
        SELECT customer_id, row_number() OVER (ORDER BY min(load_no), customer_id) AS customer_key
        FROM customer_loads GROUP BY customer_id
    ),
    product_keys AS (
        SELECT product_id, row_number() OVER (ORDER BY min(load_no), product_id) AS product_key
        FROM product_loads GROUP BY product_id
    ),
    facts AS (
        WITH
            raw_customers AS (FROM next_customers),
            raw_products AS (FROM next_products),
            raw_orders AS (FROM next_orders),
            raw_order_items AS (FROM next_items)
        FROM ${order_lines}
    )
SELECT
    order_item_id, order_id, customer_key, product_key,
    coalesce(year(order_date) * 10000 + month(order_date) * 100 + day(order_date), 0)::INTEGER AS date_key,
    country, category, quantity, line_revenue
FROM facts JOIN customer_keys USING (customer_id) JOIN product_keys USING (product_id)
