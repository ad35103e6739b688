SELECT sl_no, post_id, user_id FROM post_fact p
WHERE p.user_id IS NULL OR NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_id = p.user_id)
