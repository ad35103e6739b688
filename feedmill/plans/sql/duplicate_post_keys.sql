SELECT post_id, user_id, count(*) AS row_count, list_sort(list(sl_no)) AS sl_nos,
       CASE WHEN post_id IS NULL OR user_id IS NULL THEN 'null_key' ELSE 'repeated' END AS kind
FROM post_fact GROUP BY post_id, user_id
HAVING count(*) >= 2 OR post_id IS NULL OR user_id IS NULL
