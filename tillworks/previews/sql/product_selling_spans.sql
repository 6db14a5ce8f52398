SELECT product_id, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM ${order_lines}
GROUP BY product_id
