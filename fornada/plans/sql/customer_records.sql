-- Every record of a customer with a NIF.
-- uses: type_till_rows
SELECT * FROM (
    SELECT nif, first_name || ' ' || last_name AS name, email, phone, registered_at,
           1 AS source_store, nif AS seq
    FROM shop_customers
    UNION ALL
    SELECT customer.nif, customer.name, customer.email, NULL, NULL, 2, doc_seq FROM order_documents
    UNION ALL
    SELECT nif, customer_name, customer_email, NULL, NULL, 3, line_no FROM type_till_rows
)
WHERE nif IS NOT NULL
