-- uses: dim_product
WITH listed AS (
    SELECT * REPLACE (CASE WHEN isfinite(price) THEN price END AS price)
    FROM master_products
    WHERE sku <> ''
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY id) = 1
)
SELECT p.id, sku, coalesce(m.name, p.name) AS name,
       coalesce(m.description, p.description) AS description,
       coalesce(m.price, p.price) AS price, coalesce(m.material, p.material) AS material,
       CASE WHEN coalesce(m.name, p.name) IS DISTINCT FROM p.name
              OR coalesce(m.description, p.description) IS DISTINCT FROM p.description
              OR coalesce(m.price, p.price) IS DISTINCT FROM p.price
              OR coalesce(m.material, p.material) IS DISTINCT FROM p.material
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM dim_product p LEFT JOIN listed m USING (sku)
UNION ALL
SELECT (SELECT count(*) FROM dim_product) + row_number() OVER (ORDER BY id), sku, name,
       description, price, material, 'inserted'
FROM listed ANTI JOIN dim_product USING (sku)
