-- uses: facts
SELECT store_id, sale_date, round(fsum(total_amount), 2) AS total_sales,
       count(*) AS num_transactions, total_sales / num_transactions AS avg_transaction_value
FROM facts
GROUP BY store_id, sale_date
