-- uses: facts, number_documents, dim_date, dim_customer, dim_product
SELECT row_number() OVER (ORDER BY store_id, if(store_id < 3, order_ref, 0), line_ref) AS id,
       document_num, d.id AS date_id, c.id AS customer_id, p.id AS product_id, facts.*
FROM facts
JOIN number_documents USING (store_id, order_ref, sale_date, nif)
JOIN dim_date d USING (sale_date)
JOIN dim_customer c USING (nif)
JOIN dim_product p USING (sku)
