-- uses: facts, stores
SELECT row_number() OVER (ORDER BY round(fsum(total_amount), 2) DESC, location)::INT AS sort_no,
       location, round(fsum(total_amount), 2) AS total_sales,
       count(DISTINCT store_id) AS num_stores
FROM facts JOIN stores USING (store_id)
GROUP BY location
