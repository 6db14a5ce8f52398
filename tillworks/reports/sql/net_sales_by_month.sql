SELECT
    order_month, payment_method,
    count(DISTINCT order_id) AS total_orders,
    round(sum(amount), 2)::DOUBLE AS gross_revenue,
    round(sum(if(status = 'cancelled', amount, 0)), 2)::DOUBLE AS cancelled_revenue,
    round(sum(if(status = 'returned', amount, 0)), 2)::DOUBLE AS returned_revenue,
    round(sum(if(status IN ('cancelled', 'returned'), 0, amount)), 2)::DOUBLE AS net_revenue
FROM ${exact_lines}
GROUP BY ALL
