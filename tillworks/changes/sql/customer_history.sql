WITH
    changes AS (
        WITH customer_rows AS (
            SELECT * FROM customer_updates
            WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL
            QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
        )
        FROM ${standardized_customers}
    ),
    states AS (
        SELECT
            *,
            CASE WHEN NOT is_deleted THEN (customer_name, email, phone, city, country, signup_date, age) END AS state
        FROM (SELECT *, false AS is_deleted FROM ${silver_customers} UNION ALL BY NAME FROM changes)
    ),
    real_changes AS (
        SELECT * FROM states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
    )
SELECT
    customer_id,
    (count(state) OVER in_time)::INTEGER AS version_no,
    customer_name, email, phone, city, country, signup_date, age,
    changed_at AS valid_from,
    lead(changed_at) OVER in_time AS valid_to
FROM real_changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT is_deleted
