WITH clean_ids (reason, suggested_id) AS (
    SELECT 'invalid_customer_id', customer_id FROM ${silver_customers}
    UNION ALL SELECT 'invalid_order_id', order_id FROM ${silver_orders}
    UNION ALL SELECT 'invalid_product_id', product_id FROM ${silver_products}
)
SELECT rejection_reason, related_id, suggested_id, entries, records
FROM ${quarantine_root_causes}
JOIN clean_ids
    ON reason = rejection_reason
    AND upper(regexp_replace(related_id, '[[:space:]\pZ]', '', 'g'))
        = upper(regexp_replace(suggested_id, '[[:space:]\pZ]', '', 'g'))
QUALIFY count(*) OVER (PARTITION BY rejection_reason, related_id) = 1
