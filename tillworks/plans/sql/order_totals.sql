SELECT
    order_id, customer_id, order_date, order_month, status, payment_method, shipping_city,
    count(*) AS line_count,
    count(DISTINCT product_id) AS product_count,
    sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue
FROM ${exact_lines}
GROUP BY ALL
