-- uses: facts
SELECT 99999999 + row_number() OVER (ORDER BY store_id, order_ref) AS document_num, *
FROM (
    SELECT 1 AS store_id, id AS order_ref, created_at::DATE AS sale_date, customer_nif AS nif
    FROM shop_orders
    UNION SELECT 2, doc_seq, sale_date, customer.nif FROM dated_documents
    UNION SELECT 3, order_ref, sale_date, nif FROM facts WHERE store_id = 3
)
