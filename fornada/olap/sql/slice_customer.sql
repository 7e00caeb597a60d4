-- uses: labelled_facts
SELECT row_number() OVER (ORDER BY min(sale_date))::INT AS sort_no, month AS period,
       round(fsum(total_amount), 2) AS total_sales
FROM labelled_facts
WHERE customer = 'Inês D''Orvalim'
GROUP BY month
