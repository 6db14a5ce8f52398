-- The items that the full feed lacks, in their winning version and at the time of their first write.
SELECT
    product_id, quantity,
    min(changed_at) FILTER (NOT is_deleted) OVER (PARTITION BY order_item_id) AS changed_at
FROM item_updates ANTI JOIN raw_order_items USING (order_item_id)
WHERE order_item_id IS NOT NULL
QUALIFY NOT is_deleted AND quantity > 0 AND row_number() OVER (
    PARTITION BY order_item_id ORDER BY item_updates.changed_at DESC NULLS LAST, update_id DESC
) = 1
