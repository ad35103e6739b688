WITH {RECORDS}, {CLEAN_RUN},
last AS (SELECT coalesce(max(log_id), 0) AS m FROM run_log),
pending AS (SELECT count(*) AS n FROM raw_docs WHERE sync_ind IN ('N', 'P'))
SELECT m + 1 AS log_id, 'post_loader' AS procedure_name, TIMESTAMP '2024-06-01 00:00:00' AS run_timestamp,
       CAST(NULL AS BIGINT) AS rows_processed, 'STARTED' AS status, CAST(NULL AS VARCHAR) AS error_message,
       CAST(NULL AS BIGINT[]) AS affected_post_ids, CAST(NULL AS DOUBLE) AS duration_seconds
FROM last
UNION ALL
SELECT m + 2, 'post_loader', TIMESTAMP '2024-06-01 00:00:00', n, 'SUCCESS', NULL,
       coalesce((SELECT list(post_id ORDER BY post_id) FROM pending_accepted), []), 0.0
FROM last, pending WHERE n > 0
