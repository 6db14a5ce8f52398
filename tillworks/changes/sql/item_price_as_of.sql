WITH versions AS (
    WITH product_rows AS (
        SELECT * FROM product_updates
        WHERE changed_at IS NOT NULL
        QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, changed_at)
    )
    FROM ${standardized_products}
)
SELECT
    i.update_id, i.product_id, i.changed_at,
    v.update_id AS price_update_id,
    CASE
        WHEN v.update_id IS NULL AND listed.price > 0 THEN listed.price
        WHEN NOT v.is_deleted AND v.price > 0 THEN v.price
    END AS catalog_price
FROM (SELECT * FROM item_updates WHERE NOT is_deleted AND product_id IS NOT NULL AND changed_at IS NOT NULL) AS i
ASOF LEFT JOIN versions AS v ON v.product_id = i.product_id AND i.changed_at >= v.changed_at
LEFT JOIN ${surviving_products} AS listed ON listed.product_id = i.product_id
