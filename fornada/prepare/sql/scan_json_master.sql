SELECT 'customers' AS list_name, nif AS record_id, * EXCLUDE (nif) FROM master_customers
UNION ALL BY NAME
SELECT 'products' AS list_name, id AS record_id, * EXCLUDE (id) FROM master_products
