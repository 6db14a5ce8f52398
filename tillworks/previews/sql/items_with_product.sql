SELECT * FROM ${deduplicated_items} SEMI JOIN ${silver_products} USING (product_id)
