WITH baskets AS (
    SELECT
        order_id, customer_id, order_date,
        list((product_id, units) ORDER BY product_id) AS basket,
        round(sum(amount), 2)::DOUBLE AS revenue
    FROM (
        SELECT order_id, customer_id, order_date, product_id, sum(quantity) AS units, sum(amount) AS amount
        FROM ${exact_lines}
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    order_id,
    min(order_id) OVER (PARTITION BY customer_id, order_date, basket) AS original_order_id,
    customer_id, order_date, revenue
FROM baskets
QUALIFY order_id <> original_order_id
