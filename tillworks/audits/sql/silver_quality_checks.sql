WITH
    customers AS (SELECT *, count(*) OVER (PARTITION BY email) AS accounts FROM ${silver_customers}),
    placed AS (SELECT * FROM ${silver_orders} JOIN customers USING (customer_id)),
    verdicts (check_name, id, failed) AS (
        SELECT 'email_without_at', customer_id, NOT contains(email, '@') FROM customers
        UNION ALL SELECT 'shared_email', customer_id, contains(email, '@') AND accounts > 1 FROM customers
        UNION ALL SELECT 'undated_order', order_id, order_date IS NULL FROM placed
        UNION ALL
        SELECT
            'unknown_status', order_id,
            coalesce(status, '') NOT IN ('pending', 'shipped', 'delivered', 'cancelled', 'returned')
        FROM placed
        UNION ALL
        SELECT
            'unknown_payment', order_id,
            coalesce(payment_method, '') NOT IN ('COD', 'Credit Card', 'Debit Card', 'PayPal', 'UPI')
        FROM placed
        UNION ALL SELECT 'order_before_signup', order_id, order_date < signup_date FROM placed
        UNION ALL SELECT 'zero_unit_price', order_item_id, unit_price = 0 FROM ${silver_order_items}
        UNION ALL
        SELECT
            unnest([
                'email_without_at', 'shared_email', 'undated_order', 'unknown_status',
                'unknown_payment', 'order_before_signup', 'zero_unit_price'
            ]),
            NULL, NULL
    )
SELECT
    check_name,
    count(id) AS checked_rows,
    count(*) FILTER (failed) AS failed_rows,
    min(id) FILTER (failed) AS first_failed_id
FROM verdicts
GROUP BY check_name
