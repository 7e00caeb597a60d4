SELECT min(doc_seq) AS first_doc_seq, customer.nif AS nif, customer.name AS name,
       customer.email AS email, customer.address AS address, customer.city AS city,
       customer.postal_code AS postal_code, count(*) AS num_documents
FROM order_documents d
WHERE d.customer IS NOT NULL
GROUP BY ALL
