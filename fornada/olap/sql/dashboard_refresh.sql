-- uses: sales_by_store, sales_by_document_type, top_products, top_customers, sales_by_day
SELECT 'sales_by_store' AS report, sort_no, name AS label, total_sales FROM sales_by_store
UNION ALL SELECT 'sales_by_document_type', sort_no, name, total_sales FROM sales_by_document_type
UNION ALL SELECT 'top_products', sort_no, sku, total_sales FROM top_products
UNION ALL SELECT 'top_customers', sort_no, email, total_sales FROM top_customers
UNION ALL SELECT 'sales_by_day', sort_no, period, total_sales FROM sales_by_day
