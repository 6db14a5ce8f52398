SELECT order_id, customer_id, revenue FROM ${order_totals} ORDER BY revenue DESC, order_id
