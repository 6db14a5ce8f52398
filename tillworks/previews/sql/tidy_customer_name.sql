WITH customer_rows AS (SELECT *, customer_name AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, customer_name AS clean_value FROM ${standardized_customers}
