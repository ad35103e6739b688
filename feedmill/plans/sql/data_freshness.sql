WITH pending AS (SELECT count(*) AS n, min(insert_ts) AS oldest FROM raw_docs WHERE sync_ind IN ('N', 'P'))
SELECT (SELECT max(insert_ts) FROM raw_docs) AS last_load_ts,
       (SELECT max(run_timestamp) FROM run_log WHERE status = 'SUCCESS') AS last_success_ts,
       n AS pending_documents, oldest AS oldest_pending_ts,
       (epoch_us(TIMESTAMP '2024-06-01 00:00:00') - epoch_us(oldest)) / 3600000000.0 AS lag_hours
FROM pending
