WITH customer_rows AS (SELECT *, age AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, age AS clean_value FROM ${standardized_customers}
