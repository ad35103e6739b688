SELECT sync_ind AS status_before,
       CASE WHEN sync_ind IN ('N', 'P') THEN 'Y' ELSE sync_ind END AS status_after,
       count(*) AS documents
FROM raw_docs GROUP BY ALL
