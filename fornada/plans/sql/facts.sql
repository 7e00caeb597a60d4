-- The accepted lines of the three shops.
-- uses: source_lines
SELECT store_id,
       coalesce(order_ref, min(line_ref) OVER (PARTITION BY store_id, sale_date, nif)) AS order_ref,
       line_ref, sale_date, nif, sku, document_type_id::INT AS document_type_id,
       quantity::INT AS quantity, unit_price, quantity * unit_price AS total_amount
FROM source_lines
WHERE reason IS NULL
