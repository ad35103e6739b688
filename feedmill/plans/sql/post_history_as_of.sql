SELECT sl_no, post_id, post_title, user_id, process_ts FROM post_changes
WHERE process_ts <= TIMESTAMP '2024-05-01 00:00:00'
QUALIFY row_number() OVER (PARTITION BY sl_no ORDER BY process_ts DESC, change_id DESC) = 1
