-- uses: trailing_year_facts, dim_product
SELECT row_number() OVER (ORDER BY total_sales DESC, sku)::INT AS sort_no, *
FROM (
    SELECT name, sku, material, round(fsum(total_amount), 2) AS total_sales,
           sum(quantity)::BIGINT AS total_quantity, favg(unit_price) AS avg_price
    FROM trailing_year_facts JOIN dim_product USING (sku)
    GROUP BY ALL
)
QUALIFY sort_no <= 10
