-- Runs per task and state, retries, and the most frequent error code (ties to the smallest).
WITH codes AS (
  SELECT name, state, error_code, count(*) AS n FROM task_runs WHERE error_code IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT name, state, error_code FROM (
    SELECT *, row_number() OVER (PARTITION BY name, state ORDER BY n DESC, error_code) AS rn FROM codes) WHERE rn = 1
)
SELECT r.name, r.state, count(*) AS runs, max(scheduled_time) AS last_scheduled_time,
       count(*) FILTER (WHERE attempt_number > 1) AS retried, any_value(t.error_code) AS top_error_code
FROM task_runs r LEFT JOIN top t ON r.name = t.name AND r.state = t.state
GROUP BY r.name, r.state
