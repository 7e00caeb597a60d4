-- uses: sales_by_day
SELECT sort_no, period, total_sales, round(sum(total_sales) OVER (), 2) AS shown_total
FROM sales_by_day
WHERE sort_no <= 100
