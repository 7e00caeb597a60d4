-- Till rows with typed values; what cannot be read is null.
SELECT line_no,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND sale_date >= '0001'
            THEN TRY_CAST(sale_date AS DATE) END AS sale_date,
       TRY_CAST(regexp_extract(customer_nif, '^[ \t]*([+-]?[0-9]+)', 1) AS BIGINT) AS nif,
       nullif(product_sku, '') AS sku,
       TRY_CAST(regexp_extract(product_qty, '^[ \t]*([+-]?[0-9]+)', 1) AS BIGINT) AS quantity,
       CASE WHEN isfinite(price) THEN price END AS unit_price,
       coalesce(product_name, '') AS product_name,
       coalesce(customer_name, '') AS customer_name,
       coalesce(customer_email, '') AS customer_email
FROM (
    SELECT *, TRY_CAST(regexp_extract(product_unit_price,
        '^[ \t]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)', 1) AS DOUBLE) AS price
    FROM till_rows
)
