SELECT * FROM ${silver_quarantine} WHERE source_table = 'bronze_orders'
