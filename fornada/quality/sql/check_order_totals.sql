-- uses: document_items
WITH sums AS (
    SELECT doc_seq, round(fsum(item.product.price * item.qty), 2) AS amount
    FROM document_items
    GROUP BY doc_seq
    HAVING count(*) = count(item.qty) FILTER (isfinite(item.product.price))
)
SELECT doc_seq, CASE WHEN isfinite(total) THEN round(total, 2) END AS stored_total,
       if(len(items) = 0, 0, amount) AS computed_total,
       CASE WHEN stored_total = computed_total THEN 'ok'
            WHEN stored_total <> computed_total THEN 'mismatch' ELSE 'unknown' END AS status
FROM order_documents LEFT JOIN sums USING (doc_seq)
