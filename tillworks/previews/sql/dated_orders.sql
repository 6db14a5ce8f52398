SELECT * FROM ${silver_orders} WHERE order_date IS NOT NULL
