-- uses: facts, dim_date, customer_records, product_records
WITH early AS (
    SELECT * FROM (
        SELECT 2 AS source_store, doc_seq AS seq, sale_date FROM dated_documents
        UNION ALL SELECT 3, line_no, sale_date FROM type_till_rows
    )
    WHERE sale_date < DATE '2025-01-01'
), counts(table_name, first_rows, final_rows) AS (
    SELECT 'd_dates', count(*) FILTER (sale_date < DATE '2025-01-01'), count(*) FROM dim_date
    UNION ALL
    SELECT 'sales', count(*) FILTER (sale_date < DATE '2025-01-01'), count(*) FROM facts
    UNION ALL
    SELECT 'd_customers', count(DISTINCT nif) FILTER (source_store = 1 OR sale_date IS NOT NULL),
           count(DISTINCT nif)
    FROM customer_records LEFT JOIN early USING (source_store, seq)
    UNION ALL
    SELECT 'd_products', count(DISTINCT sku) FILTER (source_store = 1 OR sale_date IS NOT NULL),
           count(DISTINCT sku)
    FROM product_records LEFT JOIN early USING (source_store, seq)
)
SELECT table_name, first_rows, final_rows - first_rows AS added_rows, 0::BIGINT AS readded_rows,
       final_rows, 0::BIGINT AS changed_rows
FROM counts
