WITH
    monthly AS (
        SELECT order_month, category, product_id, sum(quantity) AS units, round(100 * sum(amount))::DOUBLE AS cents
        FROM ${exact_lines}
        WHERE order_month IS NOT NULL
        GROUP BY ALL
    ),
    month_before AS (SELECT * REPLACE ((order_month + INTERVAL 1 MONTH)::DATE AS order_month) FROM monthly),
    paired AS (
        SELECT
            order_month, category,
            o.cents AS old_cents,
            n.cents AS new_cents,
            round_even((n.units - o.units) * o.cents / o.units, 0) AS volume
        FROM month_before AS o FULL JOIN monthly AS n USING (order_month, category, product_id)
    )
SELECT
    order_month, category,
    coalesce(sum(old_cents), 0) / 100 AS previous_revenue,
    coalesce(sum(new_cents - old_cents - volume), 0) / 100 AS price_effect,
    coalesce(sum(volume), 0) / 100 AS volume_effect,
    coalesce(sum(new_cents) FILTER (old_cents IS NULL), 0) / 100 AS entering_products,
    coalesce(sum(-old_cents) FILTER (new_cents IS NULL), 0) / 100 AS leaving_products,
    coalesce(sum(new_cents), 0) / 100 AS revenue
FROM paired
GROUP BY ALL
