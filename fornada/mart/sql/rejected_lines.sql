-- uses: source_lines
SELECT store_id, if(store_id = 2, order_ref, line_ref) AS source_id,
       if(store_id = 2, line_ref, 0)::INT AS item_no, reason
FROM source_lines
WHERE reason IS NOT NULL
