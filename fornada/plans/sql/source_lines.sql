-- Every line of the three shops, with the first rule that it breaks, if any.
-- uses: document_items, type_till_rows
SELECT *,
       CASE WHEN sale_date IS NULL THEN 'date'
            WHEN nif IS NULL THEN 'customer'
            WHEN coalesce(sku, '') = '' THEN 'product'
            WHEN coalesce(document_type_id, 0) NOT IN (1, 2, 3) THEN 'document_type'
            WHEN quantity IS NULL OR quantity NOT BETWEEN -32768 AND 32767 THEN 'quantity'
            WHEN unit_price IS NULL OR NOT isfinite(unit_price) THEN 'price' END AS reason
FROM (
    SELECT 1 AS store_id, i.order_id AS order_ref, i.id AS line_ref,
           o.created_at::DATE AS sale_date, c.nif, p.sku, o.document_type_id,
           i.quantity::BIGINT AS quantity, p.price AS unit_price
    FROM shop_order_items i
    LEFT JOIN shop_orders o ON o.id = i.order_id
    LEFT JOIN shop_customers c ON c.nif = o.customer_nif
    LEFT JOIN shop_products p ON p.id = i.product_id
    UNION ALL
    SELECT 2, doc_seq, item_no, sale_date, nif, item.product.sku, type_id, item.qty,
           item.product.price
    FROM document_items
    UNION ALL
    SELECT 3, NULL, line_no, sale_date, nif, sku, 2, quantity, unit_price FROM type_till_rows
)
