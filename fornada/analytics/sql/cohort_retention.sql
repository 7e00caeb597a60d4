-- uses: facts
WITH customers AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (
        SELECT nif, date_trunc('month', min(sale_date))::DATE AS cohort_month
        FROM facts
        GROUP BY nif
    )
)
SELECT cohort_month, date_diff('month', cohort_month, sale_date)::INT AS month_offset, cohort_size,
       count(DISTINCT nif) AS active_customers, active_customers / cohort_size AS retention,
       round(fsum(total_amount), 2) AS total_sales
FROM facts JOIN customers USING (nif)
GROUP BY 1, 2, 3
