-- uses: trailing_year_facts, document_types
SELECT row_number() OVER (ORDER BY total_sales DESC, document_type_id)::INT AS sort_no, name,
       total_sales, num_transactions,
       total_sales / nullif(round(sum(total_sales) OVER (), 2), 0) AS share
FROM (
    SELECT document_type_id, name, round(fsum(total_amount), 2) AS total_sales,
           count(*) AS num_transactions
    FROM trailing_year_facts JOIN document_types USING (document_type_id)
    GROUP BY ALL
)
