-- The facts of the reports' default range.
-- uses: facts
SELECT * FROM facts WHERE sale_date BETWEEN DATE '2024-05-31' AND DATE '2025-05-31'
