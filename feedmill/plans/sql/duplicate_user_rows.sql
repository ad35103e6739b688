SELECT user_id, count(*) AS row_count,
       coalesce(list_sort(list(DISTINCT user_name) FILTER (WHERE user_name IS NOT NULL)), []) AS names,
       coalesce(list_sort(list(DISTINCT user_city) FILTER (WHERE user_city IS NOT NULL)), []) AS cities
FROM user_dim WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2
