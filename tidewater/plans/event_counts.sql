-- Raw-log events per table and operation: landed positions of the capture
-- schema once each, table from the folder, a missing op counted as insert.
SELECT regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table,
       coalesce(Op, 'I') AS op,
       count(*) AS rows_cnt
FROM (SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/%')
GROUP BY ALL
ORDER BY 1, 2
