-- uses: facts_by_period, trailing_year_facts
SELECT level_name,
       row_number() OVER (PARTITION BY level_name ORDER BY min(sale_date))::INT AS sort_no,
       period, round(fsum(total_amount), 2) AS total_sales,
       (SELECT round(fsum(total_amount), 2) FROM trailing_year_facts) AS grand_total
FROM facts_by_period
WHERE level_name <> 'quarter' AND sale_date IN (SELECT sale_date FROM trailing_year_facts)
GROUP BY level_name, period
