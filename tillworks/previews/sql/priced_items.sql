SELECT * FROM ${surviving_items} WHERE unit_price IS NOT NULL
