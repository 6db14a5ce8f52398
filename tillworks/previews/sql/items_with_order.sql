SELECT * FROM ${deduplicated_items} SEMI JOIN ${silver_orders} USING (order_id)
