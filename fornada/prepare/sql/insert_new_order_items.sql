WITH winners AS (
    SELECT * FROM incoming_order_items ANTI JOIN shop_order_items USING (order_id, product_id)
    WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM shop_products)
    QUALIFY row_number() OVER (PARTITION BY order_id, product_id ORDER BY entry_no) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM shop_order_items)
           + row_number() OVER (ORDER BY entry_no) AS id,
       order_id, product_id, coalesce(quantity, 1) AS quantity, entry_no
FROM winners
