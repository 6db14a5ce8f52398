SELECT * FROM ${surviving_products} WHERE category <> ''
