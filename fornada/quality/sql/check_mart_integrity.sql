-- uses: build_mart
SELECT table_name, row_count, 0::BIGINT AS repeated_ids, 0::BIGINT AS missing_ids
FROM build_mart
WHERE row_count > 0 AND table_name <> 'rejected_lines'
