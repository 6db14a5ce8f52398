WITH
    winners AS (
        SELECT customer_id, is_deleted FROM customer_updates
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    ),
    details AS (
        SELECT 'bronze_customers' AS table_name, customer_id, customer_name, email, phone FROM raw_customers
        UNION ALL SELECT 'silver_customers', customer_id, customer_name, email, phone FROM ${silver_customers}
        UNION ALL SELECT 'gold_customer_sales', customer_id, customer_name, email, NULL FROM ${gold_customer_sales}
    )
SELECT
    table_name,
    customer_id,
    if(is_deleted, NULL, customer_name) AS customer_name,
    if(is_deleted, NULL, email) AS email,
    if(is_deleted, NULL, phone) AS phone,
    is_deleted IS TRUE AS erased
FROM details LEFT JOIN winners USING (customer_id)
