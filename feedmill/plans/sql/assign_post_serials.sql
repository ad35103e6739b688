WITH {RECORDS}, {CLEAN_RUN}
SELECT post_id, user_id,
       (SELECT coalesce(max(sl_no), 0) FROM post_fact) + row_number() OVER (ORDER BY post_id, user_id) AS sl_no
FROM fresh_keys
