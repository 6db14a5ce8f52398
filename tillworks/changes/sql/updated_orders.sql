SELECT *, NULL::BIGINT AS update_id FROM raw_orders ANTI JOIN order_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_deleted, changed_at, received_at)
FROM order_updates
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted
