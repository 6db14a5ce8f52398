WITH sold AS (SELECT product_id, order_date, quantity FROM ${order_lines} WHERE order_date <= DATE '2025-12-31')
SELECT
    product_id, category, stock_quantity,
    coalesce(sum(quantity) FILTER (order_date >= DATE '2025-12-04'), 0)::BIGINT AS units_28d,
    max(order_date) AS last_sale_date,
    stock_quantity::BIGINT * 28 / nullif(units_28d, 0) AS days_of_cover
FROM ${silver_products} LEFT JOIN sold USING (product_id)
GROUP BY product_id, category, stock_quantity
