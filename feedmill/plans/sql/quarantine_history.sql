WITH quarantined AS (
  SELECT file_path, count(DISTINCT load_id) AS loads_quarantined, min(load_ts) AS first_quarantined_at,
         max(load_ts) AS last_quarantined_at FROM load_attempts WHERE outcome = 'QUARANTINED' GROUP BY file_path),
latest AS (
  SELECT file_path, error FROM load_attempts WHERE outcome = 'QUARANTINED'
  QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY load_ts DESC, attempt_id DESC) = 1),
tried AS (
  SELECT file_path, count(DISTINCT load_id) AS loads_tried, bool_or(outcome = 'LOADED') AS loaded
  FROM load_attempts GROUP BY file_path)
SELECT file_path, loads_tried, loads_quarantined, loads_tried - 1 AS retries, first_quarantined_at,
       last_quarantined_at, error AS last_error, loaded,
       file_path IN (SELECT file_path FROM landed_files) AS in_landing
FROM quarantined JOIN latest USING (file_path) JOIN tried USING (file_path)
