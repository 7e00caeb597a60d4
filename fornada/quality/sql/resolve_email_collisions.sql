-- uses: dim_customer
WITH winners AS (
    SELECT nif, first(email ORDER BY source_store, seq) AS source_email
    FROM customer_records
    GROUP BY nif
)
SELECT nif, source_store, source_email, email
FROM dim_customer JOIN winners USING (nif)
WHERE email <> source_email
