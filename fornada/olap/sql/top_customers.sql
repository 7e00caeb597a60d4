-- uses: trailing_year_facts, dim_customer
SELECT row_number() OVER (ORDER BY total_sales DESC, full_email NULLS FIRST, name NULLS FIRST)::INT
           AS sort_no,
       name, split_part(full_email, '@', 1)[:3] || '***@' || split(full_email, '@')[2] AS email,
       total_sales, num_transactions, total_sales / num_transactions AS avg_transaction_value
FROM (
    SELECT name, email AS full_email, round(fsum(total_amount), 2) AS total_sales,
           count(*) AS num_transactions
    FROM trailing_year_facts JOIN dim_customer USING (nif)
    GROUP BY ALL
)
QUALIFY sort_no <= 10
