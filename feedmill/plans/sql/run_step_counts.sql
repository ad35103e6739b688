WITH {RECORDS}, {CLEAN_RUN}
SELECT 'claim' AS step, (SELECT count(*) FROM raw_docs WHERE sync_ind = 'N') AS row_count
UNION ALL SELECT 'stage', (SELECT count(*) FROM records WHERE sync_ind IN ('N', 'P'))
UNION ALL SELECT 'insert_users', (SELECT count(*) FROM new_users)
UNION ALL SELECT 'merge_posts', (SELECT count(*) FROM post_fact p JOIN keys k
                                 ON p.post_id = k.post_id AND p.user_id = k.user_id)
                                + (SELECT count(*) FROM fresh_keys)
UNION ALL SELECT 'complete', (SELECT count(*) FROM raw_docs WHERE sync_ind IN ('N', 'P'))
