-- The lines of raw till exports that become facts.
-- uses: scan_sales_csv, match_export_keys
SELECT * FROM (
    SELECT file_name, line_position, nif, sku,
           CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     AND sale_date >= '0001' THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
           TRY_CAST(regexp_extract(product_qty, '^[ \t]*([+-]?[0-9]+)', 1) AS BIGINT) AS quantity,
           TRY_CAST(regexp_extract(product_unit_price,
               '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) AS stated_price
    FROM scan_sales_csv
    JOIN match_export_keys USING (line_no)
    JOIN (SELECT line_no, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS line_position
          FROM till_export_lines) USING (line_no)
)
WHERE sale_date IS NOT NULL AND nif IS NOT NULL AND sku <> ''
  AND quantity BETWEEN -32768 AND 32767 AND isfinite(stated_price)
