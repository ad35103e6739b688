SELECT sl_no, CASE WHEN EXISTS (SELECT 1 FROM post_changes b WHERE b.sl_no = c.sl_no AND b.process_ts <= TIMESTAMP '2024-05-01 00:00:00')
                   THEN 'update' ELSE 'insert' END AS action, post_id, post_title, user_id, process_ts
FROM post_changes c
WHERE process_ts > TIMESTAMP '2024-05-01 00:00:00' AND process_ts <= TIMESTAMP '2024-05-08 00:00:00'
QUALIFY row_number() OVER (PARTITION BY sl_no ORDER BY process_ts DESC, change_id DESC) = 1
