-- Landed positions of the capture schema per table and landing hour.
SELECT regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table,
       date_trunc('hour', landed_at) AS hour_start,
       count(*) AS events,
       count(*) FILTER (WHERE Op = 'D') AS deletes
FROM (SELECT DISTINCT * FROM landed_changes WHERE file_path LIKE 'raw/ecommerce/%')
GROUP BY ALL
