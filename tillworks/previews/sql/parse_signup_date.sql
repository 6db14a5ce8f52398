WITH customer_rows AS (SELECT *, signup_date AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, signup_date AS clean_value FROM ${standardized_customers}
