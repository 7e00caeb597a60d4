-- uses: dated_documents, type_till_rows
SELECT row_number() OVER (ORDER BY sale_date) AS id, sale_date, year(sale_date)::INT AS year,
       month(sale_date)::INT AS month, day(sale_date)::INT AS day
FROM (
    SELECT created_at::DATE AS sale_date FROM shop_orders
    UNION SELECT sale_date FROM dated_documents
    UNION SELECT sale_date FROM type_till_rows
)
WHERE sale_date IS NOT NULL
