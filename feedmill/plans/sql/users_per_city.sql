WITH {ACTIVITY}
SELECT user_city, count(DISTINCT user_id) AS users
FROM activity WHERE user_city IS NOT NULL GROUP BY user_city
