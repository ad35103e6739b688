WITH {RECORDS}, {CLEAN_RUN}
SELECT k.post_id, k.user_id, k.records, k.post_title,
       (SELECT count(*) FROM post_fact p WHERE p.post_id = k.post_id AND p.user_id = k.user_id) AS matched_rows,
       CASE WHEN EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = k.post_id AND p.user_id = k.user_id)
            THEN 'update' ELSE 'insert' END AS action
FROM keys k
