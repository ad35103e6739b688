WITH {ACTIVITY}
SELECT user_city, CAST(process_ts AS DATE) AS day, count(*) AS posts, count(DISTINCT user_id) AS users
FROM activity WHERE user_city IS NOT NULL AND process_ts IS NOT NULL
GROUP BY user_city, CAST(process_ts AS DATE)
