WITH closing AS (
  SELECT procedure_name, log_id, status, run_timestamp, error_message,
         lag(status) OVER (PARTITION BY procedure_name ORDER BY log_id) AS prev_status
  FROM run_log WHERE status IN ('SUCCESS', 'FAILED')),
failed AS (
  SELECT *, sum(CASE WHEN prev_status = 'FAILED' THEN 0 ELSE 1 END)
              OVER (PARTITION BY procedure_name ORDER BY log_id) AS streak
  FROM closing WHERE status = 'FAILED'),
streaks AS (
  SELECT procedure_name, streak, min(log_id) AS first_log_id, max(log_id) AS last_log_id,
         count(*) AS failed_runs
  FROM failed GROUP BY procedure_name, streak)
SELECT s.procedure_name, s.first_log_id, s.last_log_id, s.failed_runs,
       f.run_timestamp AS first_failed_at, l.run_timestamp AS last_failed_at,
       f.error_message AS first_error,
       NOT EXISTS (SELECT 1 FROM closing c WHERE c.procedure_name = s.procedure_name
                   AND c.log_id > s.last_log_id AND c.status = 'SUCCESS') AS still_open
FROM streaks s
JOIN failed f ON f.procedure_name = s.procedure_name AND f.log_id = s.first_log_id
JOIN failed l ON l.procedure_name = s.procedure_name AND l.log_id = s.last_log_id
