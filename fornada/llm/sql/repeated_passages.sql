-- uses: document_words
WITH windows AS (
  SELECT doc_id, i, word, CASE WHEN i + 34 <= n_words THEN string_agg(word, ' ')
    OVER (PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING) END AS passage
  FROM document_words
), counted AS (
  SELECT doc_id, i, word, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows
), judged AS (
  SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY i ROWS 34 PRECEDING) AS removed
  FROM counted
)
SELECT doc_id, count(i) AS n_words, count(i) FILTER (removed) AS n_removed,
  sha256(coalesce(string_agg(word, ' ' ORDER BY i) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id) GROUP BY 1
