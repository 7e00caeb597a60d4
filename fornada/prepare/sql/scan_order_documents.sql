-- uses: document_items
SELECT doc_seq, coalesce(item_no, -1)::INT AS item_no, len(items)::INT AS num_items,
       date AS order_date, document_type, total, customer.nif AS nif,
       customer.name AS customer_name, customer.email AS email, customer.address AS address,
       customer.city AS city, customer.postal_code AS postal_code, item.product.sku AS sku,
       item.product.name AS product_name, item.product.price AS price,
       item.product.material AS material, item.qty AS qty
FROM order_documents LEFT JOIN document_items USING (doc_seq)
