-- uses: dim_customer, dim_customer_address, dim_product
WITH checked(table_name, row_id, column_name, value, max_length, required) AS (
    SELECT 'd_customers', id, 'name', name, 64, true FROM dim_customer
    UNION ALL SELECT 'd_customers', id, 'email', email, 320, true FROM dim_customer
    UNION ALL SELECT 'd_customers', id, 'phone', phone, 32, false FROM dim_customer
    UNION ALL SELECT 'd_customer_addresses', id, 'address', address, 128, true
              FROM dim_customer_address
    UNION ALL SELECT 'd_customer_addresses', id, 'city', city, 40, true FROM dim_customer_address
    UNION ALL SELECT 'd_customer_addresses', id, 'postal_code', postal_code, 8, true
              FROM dim_customer_address
    UNION ALL SELECT 'd_products', id, 'sku', sku, 64, true FROM dim_product
    UNION ALL SELECT 'd_products', id, 'name', name, 64, true FROM dim_product
    UNION ALL SELECT 'd_products', id, 'material', material, 64, false FROM dim_product
    UNION ALL SELECT 'd_products', id, 'price', price::VARCHAR, NULL, true FROM dim_product
)
SELECT table_name, row_id, column_name, if(value IS NULL, 'null', 'too_long') AS violation,
       length(value)::INT AS actual_length
FROM checked
WHERE (value IS NULL AND required) OR length(value) > max_length
