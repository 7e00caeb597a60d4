-- uses: facts
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
              AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY num_documents) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT nif, (DATE '2025-06-01' - max(sale_date))::INT AS recency_days,
           count(DISTINCT (store_id, order_ref)) AS num_documents,
           round(fsum(total_amount), 2) AS total_sales
    FROM facts
    GROUP BY nif
)
