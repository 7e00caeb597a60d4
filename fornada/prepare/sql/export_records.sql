-- The data lines of the till exports. Fields and header are reversed, and null if malformed.
WITH parsed AS (
    SELECT line_no, file_name, line_text,
           CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN list_transform(
                    regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1),
                    lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f))
           END AS fields
    FROM till_export_lines
    WHERE line_text <> ''
)
SELECT line_no, file_name, line_text, list_reverse(fields) AS texts,
       list_reverse(first_value(fields) OVER in_file) AS header
FROM parsed
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1
