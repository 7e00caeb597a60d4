-- uses: trailing_year_facts, stores
SELECT row_number() OVER (ORDER BY round(fsum(total_amount), 2) DESC, store_id)::INT AS sort_no,
       name, location, round(fsum(total_amount), 2) AS total_sales, count(*) AS num_transactions
FROM trailing_year_facts JOIN stores USING (store_id)
GROUP BY store_id, name, location
