-- uses: facts, dim_product
SELECT coalesce(name, '') AS row_dim,
       round(fsum(if(store_id = 1, total_amount, 0)), 2) AS store_1,
       round(fsum(if(store_id = 2, total_amount, 0)), 2) AS store_2,
       round(fsum(if(store_id = 3, total_amount, 0)), 2) AS store_3
FROM facts JOIN dim_product USING (sku)
GROUP BY ALL
