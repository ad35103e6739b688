WITH linked AS (
  SELECT *, lead(status) OVER w AS c_status, lead(rows_processed) OVER w AS c_rows,
         lead(duration_seconds) OVER w AS c_dur, lead(affected_post_ids) OVER w AS c_ids
  FROM run_log WINDOW w AS (PARTITION BY procedure_name ORDER BY log_id)),
runs AS (
  SELECT procedure_name, CAST(run_timestamp AS DATE) AS day,
         CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_status ELSE 'IDLE' END AS status,
         CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_rows END AS rows_processed,
         CASE WHEN c_status IN ('SUCCESS', 'FAILED') THEN c_dur END AS duration_seconds,
         CASE WHEN c_status = 'SUCCESS' THEN coalesce(len(c_ids), 0) END AS n_ids
  FROM linked WHERE status = 'STARTED')
SELECT procedure_name, day, count(*) AS runs,
       count(*) FILTER (WHERE status = 'IDLE') AS idle_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       CAST(coalesce(sum(rows_processed), 0) AS BIGINT) AS documents,
       CAST(coalesce(sum(n_ids), 0) AS BIGINT) AS post_ids_logged,
       max(duration_seconds) AS max_duration_s
FROM runs GROUP BY procedure_name, day
