SELECT
    customer_id, customer_name, email, city, customers.country,
    count(DISTINCT order_id) AS total_orders,
    sum(quantity)::BIGINT AS total_items_bought,
    round(sum(amount), 2)::DOUBLE AS total_spent,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM ${exact_lines}
JOIN ${silver_customers} AS customers USING (customer_id)
GROUP BY ALL
ORDER BY total_spent DESC, customer_id
