-- uses: labelled_facts
SELECT dice_name,
       row_number() OVER (PARTITION BY dice_name ORDER BY min(sale_date))::INT AS sort_no,
       month AS period, round(fsum(total_amount), 2) AS total_sales
FROM (
    SELECT 'store_product' AS dice_name, * FROM labelled_facts
    WHERE store = 'Aroma da Sé' AND product = 'Pastel de Nata'
    UNION ALL
    SELECT 'store_document_type', * FROM labelled_facts
    WHERE store = 'Doce Norte' AND document_type = 'Fatura Simplificada'
    UNION ALL
    SELECT 'product_document_type', * FROM labelled_facts
    WHERE product = 'Pão d''Água' AND document_type = 'Recibo'
)
GROUP BY dice_name, month
