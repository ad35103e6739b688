WITH closing AS (
  SELECT *, lag(status) OVER (PARTITION BY procedure_name ORDER BY log_id) AS prev_status
  FROM run_log WHERE status IN ('SUCCESS', 'FAILED'))
SELECT procedure_name, log_id, run_timestamp AS failed_at, error_message
FROM closing WHERE status = 'FAILED' AND (prev_status IS NULL OR prev_status = 'SUCCESS')
