-- uses: fact_sales, dim_customer_address, stores, document_types, rejected_lines
SELECT 'sales' AS table_name, count(*) AS row_count FROM fact_sales
UNION ALL SELECT 'd_dates', count(*) FROM dim_date
UNION ALL SELECT 'd_customers', count(*) FROM dim_customer
UNION ALL SELECT 'd_customer_addresses', count(*) FROM dim_customer_address
UNION ALL SELECT 'd_products', count(*) FROM dim_product
UNION ALL SELECT 'd_stores', count(*) FROM stores
UNION ALL SELECT 'd_document_types', count(*) FROM document_types
UNION ALL SELECT 'rejected_lines', count(*) FROM rejected_lines
