-- uses: dim_product, dim_customer, dim_date, stores, document_types
SELECT level_name, member,
       row_number() OVER (PARTITION BY level_name ORDER BY number, member) AS sort_no
FROM (
    SELECT 'year' AS level_name, year::VARCHAR AS member, year AS number FROM dim_date
    UNION SELECT 'product', name, 0 FROM dim_product
    UNION SELECT 'customer', name, 0 FROM dim_customer
    UNION SELECT 'store', name, 0 FROM stores
    UNION SELECT 'document_type', name, 0 FROM document_types
)
WHERE member IS NOT NULL
