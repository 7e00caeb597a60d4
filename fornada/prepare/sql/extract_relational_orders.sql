SELECT o.id AS order_id, o.created_at, customer_nif, document_type_id, count(i.id) AS num_items,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       round(coalesce(fsum(quantity * price) FILTER (isfinite(price)), 0), 2) AS order_total
FROM shop_orders o
LEFT JOIN shop_order_items i ON i.order_id = o.id
LEFT JOIN shop_products p ON p.id = i.product_id
GROUP BY o.id, o.created_at, customer_nif, document_type_id
