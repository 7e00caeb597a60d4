SELECT *, false AS inserted FROM shop_customers
UNION ALL
SELECT nif, first_name, last_name, email, phone, TIMESTAMP '2025-06-01', true
FROM master_customers
WHERE first_name || last_name || email || phone IS NOT NULL
  AND nif NOT IN (SELECT nif FROM shop_customers)
  AND email NOT IN (SELECT email FROM shop_customers)
QUALIFY row_number() OVER (PARTITION BY email ORDER BY nif) = 1
