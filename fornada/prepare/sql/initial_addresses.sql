SELECT c.nif AS customer_nif, if(m.nif IS NULL, 'Desconhecida', address) AS address,
       if(m.nif IS NULL, 'Desconhecida', city) AS city,
       if(m.nif IS NULL, '0000-000', postal_code) AS postal_code,
       registered_at AS created_at, m.nif IS NOT NULL AS from_master
FROM shop_customers c LEFT JOIN master_customers m ON m.nif = c.nif
