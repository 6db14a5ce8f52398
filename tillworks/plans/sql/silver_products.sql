SELECT * FROM ${surviving_products} WHERE price > 0 AND category <> ''
