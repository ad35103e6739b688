WITH {RECORDS_AFTER_LOAD}, {CLEAN_RUN}
SELECT count(DISTINCT u.user_id) AS total_users, count(p.post_id) AS total_posts,
       count(DISTINCT u.user_city) AS active_cities
FROM users_after u JOIN posts_after p ON u.user_id = p.user_id
WHERE p.process_ts IS NOT NULL
