-- uses: facts
SELECT store_id, month_start, count(*) AS num_documents, round(fsum(amount), 2) AS total_sales,
       avg(lines) AS avg_lines, total_sales / num_documents AS avg_value,
       median(round(amount, 2)) AS median_value, max(round(amount, 2)) AS max_value
FROM (
    SELECT store_id, order_ref, date_trunc('month', sale_date)::DATE AS month_start,
           fsum(total_amount) AS amount, count(*) AS lines
    FROM facts
    GROUP BY ALL
)
GROUP BY store_id, month_start
