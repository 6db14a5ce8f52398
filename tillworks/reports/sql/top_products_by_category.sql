WITH monthly AS (
    SELECT order_month, product_id, sum(quantity)::BIGINT AS units, round(sum(amount), 2)::DOUBLE AS revenue
    FROM ${exact_lines}
    WHERE order_month IS NOT NULL
    GROUP BY ALL
)
SELECT
    order_month,
    category,
    row_number() OVER (PARTITION BY order_month, category ORDER BY revenue DESC, product_id)::INTEGER AS sales_rank,
    product_id, product_name, units, revenue
FROM monthly JOIN ${silver_products} USING (product_id)
QUALIFY sales_rank <= 10
