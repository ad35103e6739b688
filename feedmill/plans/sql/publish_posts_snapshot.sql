SELECT sl_no, post_id, post_title, user_id, process_ts FROM post_fact
