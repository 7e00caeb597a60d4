WITH first_address AS (
    SELECT * FROM shop_addresses
    QUALIFY row_number() OVER (PARTITION BY customer_nif ORDER BY created_at, id) = 1
), priced AS (
    SELECT order_id, row_number() OVER (PARTITION BY order_id ORDER BY i.id) - 1 AS item_no,
           count(*) OVER (PARTITION BY order_id) AS num_items,
           sum(p.price * quantity) OVER (PARTITION BY order_id) AS total,
           p.sku, p.name AS product_name, p.price, m.material, quantity AS qty
    FROM shop_order_items i
    JOIN shop_products p ON p.id = i.product_id
    LEFT JOIN master_products m ON m.id = p.id
)
SELECT o.id AS doc_seq, coalesce(item_no, -1)::INT AS item_no,
       coalesce(num_items, 0)::INT AS num_items, strftime(o.created_at, '%Y-%m-%d') AS order_date,
       CASE document_type_id WHEN 1 THEN 'fatura' WHEN 2 THEN 'recibo'
                             WHEN 3 THEN 'fatura_simplificada' END AS document_type,
       round(coalesce(total, 0), 2) AS total, nif, first_name || ' ' || last_name AS customer_name,
       email, address, city, postal_code, sku, product_name, price, material, qty
FROM shop_orders o
JOIN shop_customers c ON c.nif = o.customer_nif
LEFT JOIN first_address a ON a.customer_nif = c.nif
LEFT JOIN priced ON priced.order_id = o.id
