-- uses: dim_customer_address
SELECT nif, history_no, address, city, postal_code, created_at AS valid_from,
       lead(created_at) OVER (PARTITION BY nif ORDER BY history_no) AS valid_to,
       history_no = max(history_no) OVER (PARTITION BY nif) AS is_current
FROM dim_customer_address
