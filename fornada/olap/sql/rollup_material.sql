-- uses: facts, dim_product
SELECT row_number() OVER (ORDER BY total_sales DESC, category)::INT AS sort_no, *,
       total_sales / nullif(round(sum(total_sales) OVER (), 2), 0) AS share
FROM (
    SELECT coalesce(material, 'Não Especificado') AS category,
           round(fsum(total_amount), 2) AS total_sales, count(DISTINCT sku) AS num_products
    FROM facts JOIN dim_product USING (sku)
    GROUP BY ALL
)
