-- The rows of customer_rows, which the including statement defines, with clean values.
SELECT * REPLACE (
    array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(customer_name, ' ')), ' ')], ' ') AS customer_name,
    lower(trim(email, ' ')) AS email,
    CASE WHEN lower(phone) <> 'unknown' THEN phone END AS phone,
    nullif(array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(city, ' ')), ' ')], ' '), 'N/a') AS city,
    CASE
        WHEN lower(trim(country, ' ')) IN ('usa', 'u.s.a.', 'united states') THEN 'USA'
        WHEN lower(trim(country, ' ')) IN ('uk', 'united kingdom') THEN 'UK'
        WHEN lower(trim(country, ' ')) IN ('in', 'india') THEN 'India'
        ELSE array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(country, ' ')), ' ')], ' ')
    END AS country,
    CASE
        WHEN contains(signup_date, '0000') THEN NULL
        WHEN regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') THEN try_strptime(signup_date, '%Y-%m-%d')
        WHEN regexp_full_match(signup_date, '\d\d?/\d\d?/\d{4}') THEN try_strptime(signup_date, '%m/%d/%Y')
        WHEN regexp_full_match(signup_date, '\d\d?-[A-Za-z]{3}-\d{4}') THEN try_strptime(signup_date, '%d-%b-%Y')
    END::DATE AS signup_date,
    CASE WHEN age BETWEEN 0 AND 120 THEN age END AS age
)
FROM customer_rows
