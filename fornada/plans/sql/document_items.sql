-- One row per element of an order document's items.
-- uses: dated_documents
SELECT doc_seq, sale_date, type_id, customer.nif AS nif,
       generate_subscripts(items, 1) - 1 AS item_no, unnest(items) AS item
FROM dated_documents
