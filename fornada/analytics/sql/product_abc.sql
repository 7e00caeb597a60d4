-- uses: facts, dim_product
WITH totals AS (
    SELECT sku, round(coalesce(fsum(total_amount), 0) * 100)::HUGEINT AS cents
    FROM dim_product LEFT JOIN facts USING (sku)
    GROUP BY sku
), running AS (
    SELECT *, row_number() OVER best_first AS sort_no, sum(cents) OVER best_first AS through,
           sum(greatest(cents, 0)) OVER () AS overall
    FROM totals
    WINDOW best_first AS (ORDER BY cents DESC, sku)
)
SELECT sort_no, sku, cents / 100 AS total_sales,
       CASE WHEN cents > 0 THEN through / overall END AS cumulative_share,
       CASE WHEN cents <= 0 THEN 'N'
            WHEN (through - cents) * 100 < overall * 80 THEN 'A'
            WHEN (through - cents) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM running
