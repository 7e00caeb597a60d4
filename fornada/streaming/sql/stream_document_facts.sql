-- uses: fact_document
SELECT * FROM fact_document
