-- uses: facts
WITH resends AS (
    SELECT line_no FROM till_rows
    QUALIFY row_number() OVER (
        PARTITION BY list_transform(
            [sale_id, product_name, product_qty, product_unit_price, sale_date, customer_name,
             customer_email, product_sku, customer_nif], lambda field: coalesce(field, ''))
        ORDER BY line_no) > 1
), marked AS (
    SELECT *, store_id = 3 AND sale_date BETWEEN DATE '2024-01-01' AND DATE '2025-05-31'
              AND line_ref IN (SELECT line_no FROM resends) AS removed
    FROM facts
)
SELECT store_id, date_trunc('month', sale_date)::DATE AS month_start,
       count(*) FILTER (NOT removed) AS num_lines,
       round(fsum(total_amount) FILTER (NOT removed), 2) AS total_sales,
       count(*) FILTER (removed) AS removed_lines
FROM marked
GROUP BY ALL
