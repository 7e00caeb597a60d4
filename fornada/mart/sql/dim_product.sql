-- uses: product_records
WITH winners AS (
    SELECT * FROM product_records
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY source_store, seq, item_no) = 1
)
SELECT row_number() OVER (ORDER BY source_store, seq, item_no) AS id, sku, name, description,
       CASE WHEN isfinite(price) THEN price END AS price, material, source_store
FROM winners
