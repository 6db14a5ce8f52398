SELECT * FROM ${surviving_items} WHERE quantity > 0
