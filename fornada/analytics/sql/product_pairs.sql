-- uses: facts
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS baskets
    FROM (SELECT DISTINCT store_id, order_ref, sku FROM facts WHERE store_id < 3)
)
SELECT *, num_baskets / baskets_a AS confidence,
       num_baskets * (SELECT count(DISTINCT (store_id, order_ref)) FROM members)
           / (baskets_a * baskets_b) AS lift
FROM (
    SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS num_baskets, a.baskets AS baskets_a,
           b.baskets AS baskets_b
    FROM members a JOIN members b USING (store_id, order_ref)
    WHERE a.sku < b.sku
    GROUP BY ALL
    HAVING count(*) >= 5
)
