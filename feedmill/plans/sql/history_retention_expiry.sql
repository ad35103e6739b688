WITH cutoff AS (SELECT max(process_ts) - INTERVAL 90 DAY AS c FROM post_changes)
SELECT sl_no, post_id, post_title, user_id, process_ts FROM post_changes, cutoff
QUALIFY process_ts > c OR row_number() OVER (PARTITION BY sl_no, process_ts > c ORDER BY process_ts DESC, change_id DESC) = 1
