WITH {RECORDS},
last_runs AS (
  SELECT status FROM run_log WHERE status IN ('SUCCESS', 'FAILED')
  QUALIFY row_number() OVER (PARTITION BY procedure_name ORDER BY log_id DESC) = 1),
latest AS (
  SELECT sl_no, post_id, post_title, user_id, process_ts FROM post_changes
  QUALIFY row_number() OVER (PARTITION BY sl_no ORDER BY process_ts DESC, change_id DESC) = 1),
stored AS (SELECT sl_no, post_id, post_title, user_id, process_ts FROM post_fact),
counts AS (
  SELECT 'not_loaded' AS check_name, count(*) AS violations FROM landed_files l
  WHERE NOT EXISTS (SELECT 1 FROM raw_docs r WHERE r.filename = l.file_path)
  UNION ALL SELECT 'not_processed', count(*) FROM raw_docs WHERE sync_ind IS DISTINCT FROM 'Y'
  UNION ALL SELECT 'last_run_failed', count(*) FROM last_runs WHERE status = 'FAILED'
  UNION ALL SELECT 'null_post_key', count(*) FROM post_fact WHERE post_id IS NULL OR user_id IS NULL
  UNION ALL SELECT 'repeated_post_key', count(*) FROM (
    SELECT 1 FROM post_fact WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY post_id, user_id HAVING count(*) > 1)
  UNION ALL SELECT 'post_without_user', count(*) FROM post_fact p
  WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_id = p.user_id)
  UNION ALL SELECT 'repeated_user', count(*) FROM (
    SELECT 1 FROM user_dim WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'missing_post', count(*) FROM (
    SELECT DISTINCT post_id, user_id FROM accepted a WHERE sync_ind = 'Y'
    AND NOT EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = a.post_id AND p.user_id = a.user_id))
  UNION ALL SELECT 'history_differs', count(DISTINCT sl_no) FROM (
    (FROM stored EXCEPT FROM latest) UNION ALL (FROM latest EXCEPT FROM stored)))
SELECT check_name, violations, violations = 0 AS passed FROM counts
