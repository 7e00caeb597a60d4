-- uses: facts, dim_product
WITH places AS (
    SELECT *, row_number() OVER (PARTITION BY store_id, month_start ORDER BY total_sales DESC, sku)
                  AS place
    FROM (
        SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start, sku,
               round(fsum(total_amount), 2) AS total_sales
        FROM facts
        GROUP BY ALL
    )
)
SELECT a.store_id, a.month_start, a.place::INT AS sort_no, a.sku, name, a.total_sales,
       b.place AS previous_sort_no
FROM places a
JOIN dim_product p ON p.sku = a.sku
LEFT JOIN places b
    ON b.store_id = a.store_id AND b.sku = a.sku
   AND b.month_start = a.month_start - INTERVAL 1 MONTH
WHERE a.place <= 10
