-- uses: customer_records
WITH RECURSIVE uses AS MATERIALIZED (
    SELECT * FROM (
        SELECT DISTINCT nif, lower(trim(email, ' ')) AS email
        FROM customer_records
        WHERE contains(email, '@')
    )
    QUALIFY count(*) OVER (PARTITION BY email) <= 20
), reachable(nif, other) AS (
    SELECT nif, nif FROM customer_records
    UNION
    SELECT r.nif, b.nif FROM reachable r JOIN uses a ON a.nif = r.other JOIN uses b USING (email)
)
SELECT nif, min(other) AS cluster_nif, count(*) AS cluster_size FROM reachable GROUP BY nif
