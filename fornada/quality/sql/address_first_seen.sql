-- uses: dated_documents
SELECT min(doc_seq) AS first_doc_seq, customer.nif AS nif, customer.address AS address,
       customer.city AS city, customer.postal_code AS postal_code, min(sale_date) AS first_seen,
       count(*) AS num_documents
FROM dated_documents
WHERE sale_date IS NOT NULL AND customer.nif IS NOT NULL
GROUP BY ALL
