-- uses: fact_sales
WITH bounds AS (
    SELECT range_name, min(id) AS min_date_id, max(id) AS max_date_id
    FROM (VALUES ('trailing_year', DATE '2024-05-31', DATE '2025-05-31'),
                 ('open_start', DATE '-infinity', DATE '2021-12-31'),
                 ('future', DATE '2030-01-01', DATE '2030-12-31'),
                 ('reversed', DATE '2025-05-31', DATE '2024-05-31')) AS r(range_name, since, until)
    LEFT JOIN dim_date ON sale_date BETWEEN since AND until
    GROUP BY ALL
)
SELECT bounds.*, count(date_id) AS num_lines
FROM bounds LEFT JOIN fact_sales ON date_id BETWEEN min_date_id AND max_date_id
GROUP BY ALL
