-- uses: trailing_year_facts
SELECT row_number() OVER (ORDER BY sale_date)::INT AS sort_no,
       strftime(sale_date, '%d/%m/%Y') AS period, round(fsum(total_amount), 2) AS total_sales,
       count(*) AS num_transactions, total_sales / num_transactions AS avg_transaction_value
FROM trailing_year_facts
GROUP BY sale_date
