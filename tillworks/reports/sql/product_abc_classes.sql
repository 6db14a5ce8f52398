WITH ranked AS (
    SELECT
        product_id,
        total_revenue,
        total_revenue::DECIMAL(26, 2) AS own,
        row_number() OVER best_first AS sales_rank,
        sum(total_revenue::DECIMAL(26, 2)) OVER best_first AS so_far,
        sum(total_revenue::DECIMAL(26, 2)) OVER () AS overall
    FROM ${gold_product_sales}
    WINDOW best_first AS (ORDER BY total_revenue DESC, product_id)
)
SELECT
    product_id, total_revenue, sales_rank,
    so_far::DOUBLE / nullif(overall, 0)::DOUBLE AS cumulative_share,
    CASE WHEN so_far - own < 0.80 * overall THEN 'A' WHEN so_far - own < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM ranked
