SELECT
    rejection_reason,
    related_id,
    CASE
        WHEN related_id IS NULL THEN 'null_reference'
        WHEN rejection_reason = 'invalid_order_id' AND related_id IN (SELECT order_id FROM raw_orders)
        THEN 'order_lacks_customer'
        WHEN rejection_reason <> 'invalid_product_id' OR product_id IS NULL THEN 'unknown_parent'
        WHEN price > 0 THEN 'product_no_category'
        ELSE 'product_bad_price'
    END AS root_cause,
    entries,
    records
FROM (
    SELECT rejection_reason, related_id, count(*) AS entries, count(DISTINCT record_id) AS records
    FROM ${silver_quarantine}
    GROUP BY ALL
)
LEFT JOIN ${surviving_products} ON product_id = related_id
