-- Each fact once per time level, with the label of its period.
-- uses: facts
SELECT sale_date, total_amount, unnest(['year', 'quarter', 'month', 'day']) AS level_name,
       unnest([year(sale_date)::VARCHAR, year(sale_date) || '-Q' || quarter(sale_date),
               strftime(sale_date, '%m/%Y'), strftime(sale_date, '%d/%m/%Y')]) AS period
FROM facts
