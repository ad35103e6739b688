WITH counts AS (
  SELECT user_id, count(*) AS posts FROM post_fact WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, user_id) AS INTEGER) AS rank, user_id, posts
FROM counts ORDER BY posts DESC, user_id LIMIT 10
