-- uses: facts, dim_product
SELECT sku, store_id, price AS list_price, count(*) AS num_lines,
       round(fsum(total_amount), 2) AS total_sales, min(unit_price) AS min_price,
       max(unit_price) AS max_price, sum((unit_price <> price)::INT)::BIGINT AS off_price_lines,
       round(fsum(quantity * (unit_price - price)), 2) AS price_effect
FROM facts JOIN dim_product USING (sku)
GROUP BY ALL
