-- One row per landed file: schema and table folders, arrival time, distinct rows.
SELECT file_path,
       regexp_extract(file_path, '^raw/([^/]+)/', 1) AS schema_name,
       regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table,
       min(landed_at) AS landed_at,
       count(DISTINCT row_index) AS row_count
FROM landed_changes
GROUP BY file_path
