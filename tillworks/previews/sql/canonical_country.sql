WITH customer_rows AS (SELECT *, country AS raw_value FROM raw_customers)
SELECT customer_id, raw_value, country AS clean_value FROM ${standardized_customers}
