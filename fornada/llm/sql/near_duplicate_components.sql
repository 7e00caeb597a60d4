-- uses: document_words
WITH RECURSIVE shingles AS MATERIALIZED (
  SELECT DISTINCT doc_id,
    translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
  FROM (
    SELECT *, string_agg(word, ' ')
      OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM document_words
  )
  WHERE i = 1 OR i + 4 <= n_words
), sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1
), common AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y USING (shingle) WHERE x.doc_id <> y.doc_id GROUP BY 1, 2
), links AS MATERIALIZED (
  SELECT a, b FROM common c JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * c.n >= 75 * (x.n + y.n - c.n)
), reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reached JOIN links ON a = other
), degrees AS (
  SELECT doc_id, count(b) AS n_links FROM sizes LEFT JOIN links ON a = doc_id GROUP BY 1
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, count(*) AS component_size, n_links
FROM reached JOIN sizes USING (doc_id) JOIN degrees USING (doc_id) GROUP BY 1, 2, 5
