-- uses: fact_sales, stores, document_types
SELECT f.id, document_num, sale_date, s.name AS store_name, location, t.name AS document_type, sku,
       p.name AS product_name, coalesce(material, 'Não Especificado') AS material,
       c.name AS customer_name,
       split_part(email, '@', 1)[:3] || '***@' || split(email, '@')[2] AS masked_email,
       quantity, unit_price, total_amount
FROM fact_sales f
JOIN stores s USING (store_id)
JOIN document_types t USING (document_type_id)
JOIN dim_product p USING (sku)
JOIN dim_customer c USING (nif)
