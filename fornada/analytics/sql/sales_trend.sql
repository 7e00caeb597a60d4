-- uses: facts
WITH daily AS (
    SELECT store_id, sale_date, round(fsum(total_amount), 2) AS amount FROM facts GROUP BY ALL
), calendar AS (
    SELECT store_id, unnest(generate_series(since, until, INTERVAL 1 DAY))::DATE AS sale_date
    FROM (
        SELECT DISTINCT store_id, min(sale_date) OVER () AS since, max(sale_date) OVER () AS until
        FROM daily
    )
), filled AS (
    SELECT store_id, sale_date, coalesce(amount, 0) AS total_sales
    FROM calendar LEFT JOIN daily USING (store_id, sale_date)
)
SELECT *, avg(total_sales) OVER (series ROWS 6 PRECEDING) AS moving_avg_7,
       round(sum(total_sales) OVER (PARTITION BY store_id, year(sale_date) ORDER BY sale_date), 2)
           AS year_to_date,
       lag(total_sales, 364) OVER series AS last_year_sales
FROM filled
WINDOW series AS (PARTITION BY store_id ORDER BY sale_date)
