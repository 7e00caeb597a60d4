-- uses: facts_by_period
SELECT level_name,
       row_number() OVER (PARTITION BY level_name ORDER BY min(sale_date))::INT AS sort_no,
       period, round(fsum(total_amount), 2) AS total_sales
FROM facts_by_period
GROUP BY level_name, period
