SELECT log_id, status,
       CASE WHEN status = 'SUCCESS'
            THEN 'Processed ' || CAST(coalesce(rows_processed, 0) AS VARCHAR) || ' rows'
            ELSE 'Failed: ' || coalesce(error_message, '') END AS message
FROM run_log WHERE status IN ('SUCCESS', 'FAILED')
