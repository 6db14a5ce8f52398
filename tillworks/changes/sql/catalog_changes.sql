WITH
    next_products AS (SELECT * EXCLUDE (update_id) FROM ${updated_products}),
    next_catalog AS (WITH raw_products AS (FROM next_products) FROM ${silver_products})
SELECT
    coalesce(n.product_id, o.product_id) AS product_id,
    CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END
        AS change_type,
    CASE WHEN change_type = 'changed' THEN concat_ws(
        ',',
        CASE WHEN o.product_name IS DISTINCT FROM n.product_name THEN 'product_name' END,
        CASE WHEN o.category <> n.category THEN 'category' END,
        CASE WHEN o.price <> n.price THEN 'price' END,
        CASE WHEN o.stock_quantity IS DISTINCT FROM n.stock_quantity THEN 'stock_quantity' END
    ) END AS changed_columns,
    o.price AS old_price,
    n.price AS new_price
FROM ${silver_products} AS o FULL JOIN next_catalog AS n ON n.product_id = o.product_id
WHERE o IS DISTINCT FROM n
