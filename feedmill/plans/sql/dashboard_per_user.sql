WITH {ACTIVITY},
named AS (SELECT * FROM activity WHERE user_name IS NOT NULL AND process_ts IS NOT NULL),
timed AS (
  SELECT *, epoch_us(process_ts) AS t, min(epoch_us(process_ts)) OVER w AS lo, max(epoch_us(process_ts)) OVER w AS hi
  FROM named WINDOW w AS (PARTITION BY user_name)),
binned AS (SELECT *, CASE WHEN hi = lo THEN 0 ELSE least(9, (t - lo) * 10 // (hi - lo)) END AS bin FROM timed),
totals AS (
  SELECT user_name, count(*) AS posts, min(process_ts) AS first_ts, max(process_ts) AS last_ts,
         list_transform(range(10), lambda b: len(list_filter(list(bin), lambda x: x = b))) AS bins
  FROM binned GROUP BY user_name),
cities AS (
  SELECT user_name, list({'user_city': user_city, 'users': users} ORDER BY user_city) AS cities
  FROM (SELECT user_name, user_city, count(DISTINCT user_id) AS users FROM named
        WHERE user_city IS NOT NULL GROUP BY ALL) GROUP BY user_name)
SELECT user_name, posts, first_ts, last_ts, bins, coalesce(cities, []) AS cities
FROM totals LEFT JOIN cities USING (user_name)
