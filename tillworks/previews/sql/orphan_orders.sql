SELECT * FROM raw_orders ANTI JOIN ${silver_customers} USING (customer_id)
