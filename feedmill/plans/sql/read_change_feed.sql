WITH {RECORDS_AFTER_LOAD},
pending AS (SELECT n.filename, r.id IS NULL AS added, n.sync_ind, r.sync_ind AS earlier FROM raw_new n LEFT JOIN raw_docs r ON r.id = n.id
            WHERE n.sync_ind IN ('N', 'P'))
SELECT 'steady' AS reader, CAST(n AS INTEGER) AS read_no, filename, 'insert' AS change, NULL AS old_sync_ind, 'N' AS new_sync_ind
FROM pending, range(1, 3) t(n) WHERE added
UNION ALL SELECT 'steady', 3, filename, 'update', sync_ind, 'Y' FROM pending
UNION ALL SELECT 'late', 1, filename, CASE WHEN added THEN 'insert' ELSE 'update' END, earlier, 'Y' FROM pending
