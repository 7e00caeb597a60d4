-- uses: dim_customer, dim_product
SELECT entity, key_value, count(*) FILTER (source_store = 1) AS store_1_records,
       count(*) FILTER (source_store = 2) AS store_2_records,
       count(*) FILTER (source_store = 3) AS store_3_records,
       count(DISTINCT name) AS num_names,
       count(*) FILTER (name IS DISTINCT FROM winner) AS other_name_records
FROM (
    SELECT 'customer' AS entity, nif::VARCHAR AS key_value, r.source_store, r.name, w.name AS winner
    FROM customer_records r JOIN dim_customer w USING (nif)
    UNION ALL
    SELECT 'product', sku, r.source_store, r.name, w.name
    FROM product_records r JOIN dim_product w USING (sku)
)
GROUP BY ALL
