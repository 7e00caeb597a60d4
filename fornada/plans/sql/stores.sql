-- The store dimension.
SELECT * FROM (VALUES (1, 'Doce Norte', 'Viseu'), (2, 'Aroma da Sé', 'Lisboa'),
                      (3, 'Pastel & Tradição', 'Coimbra')) AS listed(store_id, name, location)
