-- Facts with their member at every level.
-- uses: facts, stores, document_types, dim_product, dim_customer
SELECT total_amount, sale_date, s.name AS store, t.name AS document_type, p.name AS product,
       c.name AS customer, strftime(sale_date, '%m/%Y') AS month, year(sale_date)::VARCHAR AS year
FROM facts
JOIN stores s USING (store_id)
JOIN document_types t USING (document_type_id)
JOIN dim_product p USING (sku)
JOIN dim_customer c USING (nif)
