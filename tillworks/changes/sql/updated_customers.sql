SELECT *, NULL::BIGINT AS update_id FROM raw_customers ANTI JOIN customer_updates USING (customer_id)
UNION ALL BY NAME
SELECT * EXCLUDE (is_deleted, changed_at, received_at)
FROM customer_updates
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT is_deleted
