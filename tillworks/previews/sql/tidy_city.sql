WITH customer_rows AS (SELECT *, city AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, city AS clean_value FROM ${standardized_customers}
