WITH medians AS (
    SELECT
        product_id,
        list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price,
        count(*) AS product_items
    FROM ${silver_order_items}
    GROUP BY product_id
)
SELECT order_item_id, product_id, unit_price, median_price, product_items
FROM ${silver_order_items} JOIN medians USING (product_id)
WHERE product_items >= 5 AND (unit_price > 4 * median_price OR unit_price < median_price / 4)
