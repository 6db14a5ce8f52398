SELECT status, count(DISTINCT order_id) AS total_orders FROM ${order_lines} GROUP BY status
