SELECT *, NULL::BIGINT AS update_id FROM raw_order_items ANTI JOIN item_updates USING (order_item_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_deleted, changed_at, received_at)
FROM item_updates
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted
