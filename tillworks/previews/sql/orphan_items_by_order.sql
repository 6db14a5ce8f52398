SELECT * FROM raw_order_items ANTI JOIN ${silver_orders} USING (order_id) WHERE order_id IS NOT NULL
