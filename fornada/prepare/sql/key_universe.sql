-- uses: customer_records, product_records
SELECT key_type, key_value, bool_or(source_store = 1) AS in_relational,
       bool_or(source_store = 2) AS in_documents
FROM (
    SELECT 'sku' AS key_type, sku AS key_value, source_store FROM product_records
    UNION ALL SELECT 'nif', nif::VARCHAR, source_store FROM customer_records
)
WHERE source_store < 3
GROUP BY ALL
