-- Every record of a product with a SKU.
-- uses: document_items, type_till_rows
SELECT * FROM (
    SELECT sku, name, description, price, NULL::VARCHAR AS material, 1 AS source_store,
           id AS seq, 0 AS item_no
    FROM shop_products
    UNION ALL
    SELECT item.product.sku, item.product.name, NULL, item.product.price, item.product.material,
           2, doc_seq, item_no
    FROM document_items
    UNION ALL
    SELECT sku, product_name, NULL, unit_price, NULL, 3, line_no, 0 FROM type_till_rows
)
WHERE sku <> ''
