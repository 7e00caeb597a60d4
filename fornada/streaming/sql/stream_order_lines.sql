-- uses: fact_relational
SELECT * FROM fact_relational
