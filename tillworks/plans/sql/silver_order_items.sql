SELECT * FROM ${surviving_items}
WHERE quantity > 0
    AND unit_price IS NOT NULL
    AND order_id IN (SELECT order_id FROM ${silver_orders})
    AND product_id IN (SELECT product_id FROM ${silver_products})
