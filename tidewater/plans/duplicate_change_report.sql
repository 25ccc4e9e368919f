-- Changes (table, op, commit text, image) found at two or more landed positions.
WITH pos AS (SELECT DISTINCT * FROM landed_changes)
SELECT regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1) AS src_table,
       (min({'f': file_path, 'r': row_index})).f AS first_file,
       (min({'f': file_path, 'r': row_index})).r AS first_row,
       count(*) AS copies
FROM pos
GROUP BY regexp_extract(file_path, '^raw/[^/]+/([^/]+)/', 1), Op, dms_commit_ts, row_image
HAVING count(*) >= 2
