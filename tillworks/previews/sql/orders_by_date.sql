SELECT order_date, order_id, revenue FROM ${order_totals} WHERE order_date IS NOT NULL ORDER BY order_date
