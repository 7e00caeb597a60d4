-- uses: export_records
SELECT line_no, file_name,
       CASE WHEN header IS NULL THEN 'header' WHEN texts IS NULL THEN 'quote'
            ELSE 'field_count' END AS problem,
       line_text
FROM export_records
WHERE (len(texts) = len(header)) IS NOT TRUE
