WITH customer_rows AS (SELECT *, phone AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, phone AS clean_value FROM ${standardized_customers}
