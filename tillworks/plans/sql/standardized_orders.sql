-- The rows of order_rows, which the including statement defines, with clean values.
SELECT * REPLACE (
    CASE
        WHEN contains(order_date, '0000') THEN NULL
        WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') THEN try_strptime(order_date, '%Y-%m-%d')
        WHEN regexp_full_match(order_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(order_date, '%m/%d/%Y')
        WHEN regexp_full_match(order_date, '\d\d?\.\d\d?\.\d{4}') THEN try_strptime(order_date, '%d.%m.%Y')
    END::DATE AS order_date,
    lower(trim(status, ' ')) AS status,
    CASE lower(trim(payment_method, ' '))
        WHEN 'cod' THEN 'COD'
        WHEN 'cash on delivery' THEN 'COD'
        WHEN 'credit card' THEN 'Credit Card'
        WHEN 'debit card' THEN 'Debit Card'
        WHEN 'paypal' THEN 'PayPal'
        WHEN 'upi' THEN 'UPI'
        ELSE trim(payment_method, ' ')
    END AS payment_method,
    CASE
        WHEN lower(trim(shipping_city, ' ')) = 'bangalore' THEN 'Bengaluru'
        ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(shipping_city, ' ')), ' ')], ' ')
    END AS shipping_city
)
FROM order_rows
