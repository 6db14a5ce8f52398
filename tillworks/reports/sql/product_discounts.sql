SELECT
    product_id, catalog_price,
    count(*) AS line_count,
    count(*) FILTER (unit_price < catalog_price) AS discounted_lines,
    count(*) FILTER (unit_price > catalog_price) AS marked_up_lines,
    round(sum(quantity * catalog_price::VARCHAR::DECIMAL(28, 16)), 2)::DOUBLE AS list_revenue,
    round(sum(amount), 2)::DOUBLE AS revenue,
    sum(line_revenue) / sum(quantity * catalog_price) AS price_realization
FROM ${exact_lines}
GROUP BY product_id, catalog_price
