-- uses: facts
SELECT row_number() OVER (ORDER BY min(sale_date))::INT AS sort_no,
       strftime(sale_date, '%m/%Y') AS period, round(fsum(total_amount), 2) AS total_sales,
       count(*) AS num_transactions, total_sales / num_transactions AS avg_transaction_value
FROM facts
GROUP BY period
