-- uses: export_records
SELECT line_no, file_name,
       texts[list_position(header, 'sale_id')] AS sale_id,
       texts[list_position(header, 'product_name')] AS product_name,
       texts[list_position(header, 'product_qty')] AS product_qty,
       texts[list_position(header, 'product_unit_price')] AS product_unit_price,
       texts[list_position(header, 'sale_date')] AS sale_date,
       texts[list_position(header, 'customer_name')] AS customer_name,
       texts[list_position(header, 'customer_email')] AS customer_email
FROM export_records
WHERE len(texts) = len(header)
