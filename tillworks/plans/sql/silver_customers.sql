WITH customer_rows AS (
    SELECT * FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY customer_name, email, phone, city, country, signup_date, age
    ) = 1
)
SELECT * FROM ${standardized_customers}
