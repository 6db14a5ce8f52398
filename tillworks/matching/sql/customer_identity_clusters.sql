WITH RECURSIVE
    accounts AS (
        SELECT customer_id, email, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS digits
        FROM ${silver_customers}
    ),
    contacts AS (
        SELECT customer_id, email AS contact FROM accounts WHERE contains(email, '@')
        UNION ALL
        SELECT customer_id, digits FROM accounts WHERE length(digits) = 10 AND digits <> repeat(digits[1], 10)
    ),
    reachable (customer_id, other) AS (
        SELECT customer_id, customer_id FROM accounts
        UNION
        SELECT reachable.customer_id, b.customer_id
        FROM reachable JOIN contacts AS a ON a.customer_id = other JOIN contacts AS b USING (contact)
    )
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY customer_id
