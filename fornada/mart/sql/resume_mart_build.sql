-- uses: fact_sales
SELECT store_id, year(sale_date)::INT AS sale_year, count(*) AS num_lines, min(id) AS min_id,
       max(id) AS max_id, count(DISTINCT document_num) AS num_documents,
       round(fsum(total_amount), 2) AS total_sales
FROM fact_sales
GROUP BY ALL
