-- uses: facts
SELECT coalesce(store, 0) AS store_id, coalesce(type_id, 0) AS document_type_id,
       coalesce(year, 0)::INT AS sale_year, round(fsum(total_amount), 2) AS total_sales,
       count(*) AS num_lines, count(DISTINCT document) AS num_documents,
       count(DISTINCT nif) AS num_customers, count(DISTINCT sku) AS num_products
FROM (
    SELECT store_id AS store, document_type_id AS type_id, year(sale_date) AS year,
           (store_id, order_ref) AS document, nif, sku, total_amount
    FROM facts
)
GROUP BY CUBE (store, type_id, year)
HAVING count(*) > 0
