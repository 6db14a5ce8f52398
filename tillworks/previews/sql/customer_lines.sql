SELECT * FROM ${silver_order_items} JOIN ${silver_orders} USING (order_id) JOIN ${silver_customers} USING (customer_id)
