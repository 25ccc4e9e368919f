-- The 20 newest runs, then only load and merge runs.
SELECT run_id, name, state, scheduled_time, error_message
FROM (SELECT * FROM task_runs ORDER BY scheduled_time DESC, run_id DESC LIMIT 20)
WHERE name IN ('LOAD_CHANGES', 'MERGE_MIRROR')
ORDER BY scheduled_time DESC, run_id DESC
