-- uses: labelled_facts
WITH listed AS (
    SELECT total_amount, ['store', 'product', 'document_type', 'month', 'year'] AS levels,
           [store, coalesce(product, ''), document_type, month, year] AS members,
           unnest([1, 1, 1, 1, 2, 2, 2, 3, 3, 4]) AS r, unnest([2, 3, 4, 5, 3, 4, 5, 4, 5, 5]) AS c
    FROM labelled_facts
)
SELECT levels[r] AS row_level, levels[c] AS col_level, members[r] AS row_dim,
       members[c] AS col_dim, round(fsum(total_amount), 2) AS total_sales
FROM listed
GROUP BY ALL
