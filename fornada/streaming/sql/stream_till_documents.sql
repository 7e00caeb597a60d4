-- uses: fact_csv
SELECT sale_date, nif, order_ref, count(*) AS num_lines, sum(quantity)::BIGINT AS total_quantity,
       round(fsum(total_amount), 2) AS total_sales
FROM fact_csv
GROUP BY ALL
