WITH keyed AS (
  SELECT user_id, user_city, lower(regexp_replace(user_city, '^\s+|\s+$', '', 'g')) AS city_key
  FROM user_dim WHERE user_city IS NOT NULL)
SELECT city_key, list_sort(list(DISTINCT user_city)) AS spellings, count(DISTINCT user_id) AS users
FROM keyed GROUP BY city_key HAVING count(DISTINCT user_city) >= 2
