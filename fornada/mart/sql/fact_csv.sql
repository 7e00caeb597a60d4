-- uses: facts
SELECT * FROM facts WHERE store_id = 3
