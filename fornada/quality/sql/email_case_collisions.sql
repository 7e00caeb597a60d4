-- uses: dim_customer
SELECT lower(email) AS folded_email, count(*) AS num_customers,
       count(DISTINCT email) AS num_spellings, arg_min(nif, id) AS first_nif
FROM dim_customer
WHERE email <> ''
GROUP BY ALL
HAVING count(*) > 1
