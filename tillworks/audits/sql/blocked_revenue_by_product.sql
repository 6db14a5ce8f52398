SELECT
    items.product_id,
    CASE WHEN listed.product_id IS NULL THEN 'unknown_product' WHEN price > 0 THEN 'no_category' ELSE 'bad_price' END
        AS cause,
    count(*) AS blocked_items,
    count(DISTINCT order_id) AS blocked_orders,
    sum(quantity)::BIGINT AS blocked_units,
    round(sum(quantity * unit_price::VARCHAR::DECIMAL(28, 16)), 2)::DOUBLE AS blocked_revenue
FROM ${surviving_items} AS items
JOIN ${silver_orders} USING (order_id)
LEFT JOIN ${surviving_products} AS listed ON listed.product_id = items.product_id
WHERE quantity > 0
    AND unit_price IS NOT NULL
    AND items.product_id IS NOT NULL
    AND (price > 0 AND category <> '') IS NOT TRUE
GROUP BY ALL
