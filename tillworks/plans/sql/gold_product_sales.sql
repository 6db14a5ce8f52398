SELECT
    product_id, product_name, category,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_quantity_sold,
    round(sum(amount), 2)::DOUBLE AS total_revenue
FROM ${exact_lines}
JOIN ${silver_products} USING (product_id, category)
GROUP BY ALL
ORDER BY total_revenue DESC, product_id
