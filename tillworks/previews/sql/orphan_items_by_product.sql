SELECT * FROM raw_order_items ANTI JOIN ${silver_products} USING (product_id) WHERE product_id IS NOT NULL
