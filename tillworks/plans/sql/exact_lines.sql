-- The wide sales table with each line's value as a decimal, which adds up without error.
SELECT *, quantity * unit_price::VARCHAR::DECIMAL(28, 16) AS amount FROM ${order_lines}
