WITH
    finished AS (SELECT * FROM ${order_lines} WHERE status IN ('delivered', 'returned')),
    categories AS (
        SELECT category, count(DISTINCT order_id) FILTER (status = 'returned') / count(DISTINCT order_id) AS rate
        FROM finished
        GROUP BY category
    )
SELECT
    product_id, category,
    count(DISTINCT order_id) AS finished_orders,
    count(DISTINCT order_id) FILTER (status = 'returned') AS returned_orders,
    returned_orders / finished_orders AS return_rate,
    rate AS category_return_rate
FROM finished JOIN categories USING (category)
GROUP BY product_id, category, rate
