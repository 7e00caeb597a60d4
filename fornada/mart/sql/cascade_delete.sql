-- uses: build_mart
WITH inactive AS (
    SELECT nif FROM dim_customer EXCEPT SELECT nif FROM facts WHERE sale_date >= DATE '2023-06-01'
), wheat AS (
    SELECT sku FROM dim_product WHERE material = 'Trigo'
), deleted(table_name, n) AS (
    SELECT 'd_customers', count(*) FROM inactive
    UNION ALL SELECT 'd_products', count(*) FROM wheat
    UNION ALL SELECT 'd_customer_addresses', count(*)
              FROM dim_customer_address WHERE nif IN (FROM inactive)
    UNION ALL SELECT 'sales', count(*)
              FROM facts WHERE nif IN (FROM inactive) OR sku IN (FROM wheat)
)
SELECT table_name, row_count AS rows_before, coalesce(n, 0) AS rows_deleted,
       row_count - coalesce(n, 0) AS rows_after
FROM build_mart LEFT JOIN deleted USING (table_name)
WHERE table_name <> 'rejected_lines'
