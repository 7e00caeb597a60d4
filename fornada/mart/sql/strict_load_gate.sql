-- uses: rejected_lines, check_domains
SELECT *, max(violations) OVER () = 0 AS published
FROM (
    SELECT 'lines' AS check_name, count(*) AS violations FROM rejected_lines
    UNION ALL
    SELECT 'address_owners', count(*)
    FROM shop_addresses ANTI JOIN dim_customer ON nif = customer_nif
    UNION ALL
    SELECT 'domains', count(*) FROM check_domains
    UNION ALL
    SELECT 'emails', count(email)
    FROM (SELECT email FROM dim_customer GROUP BY email HAVING count(*) > 1)
)
