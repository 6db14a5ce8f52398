SELECT *, NULL::BIGINT AS update_id FROM raw_products ANTI JOIN product_updates USING (product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_deleted, changed_at, received_at)
FROM product_updates
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted
