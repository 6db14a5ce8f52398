WITH customer_rows AS (SELECT *, email AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, email AS clean_value FROM ${standardized_customers}
