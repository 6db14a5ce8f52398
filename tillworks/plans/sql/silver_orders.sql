SELECT * FROM ${surviving_orders} WHERE customer_id IN (SELECT customer_id FROM raw_customers)
