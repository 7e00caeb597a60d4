-- One row per word of each text, numbered from 1.
SELECT doc_id, generate_subscripts(words, 1) AS i, unnest(words) AS word, len(words) AS n_words
FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents)
