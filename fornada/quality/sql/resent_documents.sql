SELECT min(doc_seq) AS first_doc_seq, max(doc_seq) AS last_doc_seq, count(*) AS copies
FROM order_documents d
GROUP BY d.customer, items, total, date, document_type
HAVING count(*) > 1
