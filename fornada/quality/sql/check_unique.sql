SELECT table_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'shop_customers' AS table_name, email AS key_value FROM shop_customers
    UNION ALL SELECT 'master_customers', email FROM master_customers
    UNION ALL SELECT 'shop_products', sku FROM shop_products
    UNION ALL SELECT 'master_products', sku FROM master_products
    UNION ALL SELECT 'shop_order_items', order_id || '/' || product_id FROM shop_order_items
    UNION ALL SELECT 'incoming_order_items', order_id || '/' || product_id FROM incoming_order_items
)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
