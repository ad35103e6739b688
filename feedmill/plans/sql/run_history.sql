WITH named AS (SELECT * FROM run_log WHERE procedure_name = 'post_loader_000'),
linked AS (
  SELECT *, lead(status) OVER w AS c_status, lead(run_timestamp) OVER w AS c_ts,
         lead(rows_processed) OVER w AS c_rows, lead(duration_seconds) OVER w AS c_dur
  FROM named WINDOW w AS (ORDER BY log_id)),
clock AS (SELECT max(run_timestamp) AS now FROM named)
SELECT log_id AS start_log_id, run_timestamp AS started_at,
       CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_ts END AS closed_at,
       CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_status ELSE 'IDLE' END AS status,
       CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_rows END AS rows_processed,
       CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_dur END AS duration_seconds
FROM linked, clock
WHERE status = 'STARTED' AND run_timestamp >= now - INTERVAL 1 HOUR AND run_timestamp <= now
