-- uses: new_addresses, dim_customer
WITH records AS (
    SELECT customer_nif AS nif, address, city, postal_code, created_at, 1 AS store, id AS seq
    FROM shop_addresses
    UNION ALL
    SELECT nif, address, city, postal_code, first_seen::TIMESTAMP, 2, first_doc_seq
    FROM new_addresses
)
SELECT row_number() OVER (ORDER BY c.id, created_at, store, seq) AS id, c.id AS customer_id, nif,
       row_number() OVER (PARTITION BY nif ORDER BY created_at, store, seq)::INT AS history_no,
       address, city, postal_code, created_at, store AS source_store
FROM records JOIN dim_customer c USING (nif)
