-- Edit distance is spelled out on code points, because levenshtein here counts bytes.
-- uses: scan_sales_csv
WITH sales AS (
    SELECT line_no, nullif(lower(trim(customer_email, ' ')), '') AS email,
           nullif(lower(trim(product_name, ' ')), '') AS text
    FROM scan_sales_csv
), owners AS (
    SELECT lower(trim(email, ' ')) AS email, min(nif) AS nif
    FROM master_customers GROUP BY 1 HAVING count(*) = 1
), products AS (
    SELECT id, sku, nullif(lower(trim(name, ' ')), '') AS text FROM master_products
), cuts AS (
    SELECT text, left(text, i) AS head, unnest([substr(text, i + 1), substr(text, i + 2)]) AS tail
    FROM (
        SELECT text, unnest(range(length(text) + 1)) AS i
        FROM (SELECT text FROM sales UNION SELECT text FROM products)
    )
), nearest AS (
    SELECT a.text, sku, (a.text <> b.text)::INT AS name_distance
    FROM cuts a JOIN cuts b USING (head, tail) JOIN products p ON p.text = b.text
    QUALIFY row_number() OVER (PARTITION BY a.text ORDER BY name_distance, id) = 1
)
SELECT line_no, nif, sku, name_distance
FROM sales LEFT JOIN owners USING (email) LEFT JOIN nearest USING (text)
