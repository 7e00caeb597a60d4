-- uses: customer_records
WITH winners AS (
    SELECT * FROM customer_records
    QUALIFY row_number() OVER (PARTITION BY nif ORDER BY source_store, seq) = 1
)
SELECT row_number() OVER (ORDER BY source_store, seq) AS id, nif, name,
       CASE WHEN email <> ''
             AND row_number() OVER (PARTITION BY email ORDER BY source_store, seq) > 1
            THEN regexp_replace(email, '@|$', '+' || nif || '\0') ELSE email END AS email,
       phone, coalesce(registered_at, TIMESTAMP '2025-06-01') AS registered_at, source_store
FROM winners
