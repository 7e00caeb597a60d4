-- uses: rollup_time
SELECT level_name AS granularity, grand_total AS total_sales, count(*) AS num_periods,
       grand_total / count(*) AS avg_period_sales, max(r.total_sales) AS best_sales,
       first(period ORDER BY r.total_sales DESC, sort_no) AS best_period
FROM rollup_time r
GROUP BY level_name, grand_total
