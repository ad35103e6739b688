WITH {ACTIVITY}
SELECT count(DISTINCT user_id) AS total_users,
       count(post_id) AS total_posts,
       count(DISTINCT user_city) AS active_cities
FROM activity
