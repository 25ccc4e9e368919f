-- Landed positions whose commit time is missing or cannot be read.
SELECT file_path, row_index, dms_commit_ts,
       CASE WHEN dms_commit_ts IS NULL OR dms_commit_ts = '' THEN 'missing' ELSE 'unparsable' END AS reason
FROM (SELECT DISTINCT * FROM landed_changes)
WHERE dms_commit_ts IS NULL OR dms_commit_ts = ''
   OR NOT regexp_full_match(dms_commit_ts, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(\+00:00)?')
   OR try_cast(regexp_replace(replace(dms_commit_ts, 'T', ' '), '\+00:00$', '') AS TIMESTAMP) IS NULL
