SELECT 'shop_addresses.customer_nif' AS rule_name, id AS row_id, customer_nif AS missing_key
FROM shop_addresses WHERE customer_nif NOT IN (SELECT nif FROM shop_customers)
UNION ALL
SELECT 'shop_orders.customer_nif', id, customer_nif
FROM shop_orders WHERE customer_nif NOT IN (SELECT nif FROM shop_customers)
UNION ALL
SELECT 'shop_orders.document_type_id', id, document_type_id
FROM shop_orders WHERE document_type_id NOT IN (SELECT id FROM shop_document_types)
UNION ALL
SELECT 'shop_order_items.order_id', id, order_id
FROM shop_order_items WHERE order_id NOT IN (SELECT id FROM shop_orders)
UNION ALL
SELECT 'shop_order_items.product_id', id, product_id
FROM shop_order_items WHERE product_id NOT IN (SELECT id FROM shop_products)
