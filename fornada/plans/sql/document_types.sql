-- The document type dimension.
SELECT * FROM (VALUES (1, 'Fatura'), (2, 'Recibo'), (3, 'Fatura Simplificada'))
    AS listed(document_type_id, name)
