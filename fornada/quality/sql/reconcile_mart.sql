-- uses: source_lines
SELECT store_id, coalesce(strftime(sale_date, '%m/%Y'), 'unknown') AS period,
       count(*) AS source_lines, count(*) - count(reason) AS loaded_lines,
       count(reason) AS rejected_lines,
       round(coalesce(fsum(quantity * unit_price) FILTER (isfinite(unit_price)), 0), 2)
           AS source_amount,
       round(coalesce(fsum(quantity * unit_price) FILTER (reason IS NULL), 0), 2) AS loaded_amount
FROM source_lines
GROUP BY ALL
