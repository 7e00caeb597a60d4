-- uses: facts, address_validity
SELECT coalesce(a.city, 'Não Especificado') AS city, year(sale_date)::INT AS sale_year,
       round(fsum(total_amount), 2) AS total_sales, count(*) AS num_lines,
       count(DISTINCT f.nif) AS num_customers
FROM facts f
LEFT JOIN address_validity a
    ON a.nif = f.nif AND sale_date >= valid_from::DATE
   AND sale_date < coalesce(valid_to::DATE, DATE 'infinity')
GROUP BY 1, 2
