-- Each product as delivered, with a null time, and after each of its timed changes.
WITH product_rows AS (
    SELECT * FROM product_updates
    WHERE product_id IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id, changed_at)
)
FROM ${standardized_products}
UNION ALL BY NAME
SELECT *, false AS is_deleted FROM ${surviving_products}
