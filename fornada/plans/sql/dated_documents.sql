-- Order documents with their readable day and their type id.
SELECT *,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date >= '0001'
            THEN TRY_CAST(date AS DATE) END AS sale_date,
       list_position(['fatura', 'recibo', 'fatura_simplificada'], document_type) AS type_id
FROM order_documents
