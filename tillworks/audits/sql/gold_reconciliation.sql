WITH
    summaries (table_name, summary_rows, units, revenue) AS (
        SELECT 'gold_daily_sales', count(*), sum(total_items_sold), sum(total_revenue::DECIMAL(26, 2))
        FROM ${gold_daily_sales}
        UNION ALL
        SELECT 'gold_product_sales', count(*), sum(total_quantity_sold), sum(total_revenue::DECIMAL(26, 2))
        FROM ${gold_product_sales}
        UNION ALL
        SELECT 'gold_customer_sales', count(*), sum(total_items_bought), sum(total_spent::DECIMAL(26, 2))
        FROM ${gold_customer_sales}
    ),
    compared AS (
        SELECT
            table_name,
            summary_rows,
            coalesce(units, 0)::BIGINT AS units,
            coalesce(revenue, 0)::DOUBLE AS revenue,
            coalesce(sum(quantity) FILTER (left_out), 0)::BIGINT AS excluded_units,
            coalesce(round(sum(amount) FILTER (left_out), 2), 0)::DOUBLE AS excluded_revenue,
            coalesce(sum(quantity), 0)::BIGINT AS silver_units,
            coalesce(round(sum(amount), 2), 0)::DOUBLE AS silver_revenue
        FROM (
            SELECT *, table_name = 'gold_daily_sales' AND order_date IS NULL AS left_out
            FROM summaries LEFT JOIN ${exact_lines} ON true
        )
        GROUP BY ALL
    )
SELECT
    * EXCLUDE (summary_rows),
    units + excluded_units = silver_units
        AND abs(revenue + excluded_revenue - silver_revenue) <= (summary_rows + 1) / 100 AS balanced
FROM compared
