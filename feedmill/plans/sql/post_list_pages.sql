WITH listed AS (
  SELECT p.process_ts, p.sl_no, row_number() OVER (ORDER BY p.process_ts DESC, p.sl_no) AS place
  FROM user_dim u JOIN post_fact p ON u.user_id = p.user_id WHERE p.process_ts IS NOT NULL)
SELECT (place - 1) // 100 + 1 AS page, count(*) AS posts, arg_min(process_ts, place) AS first_ts, arg_min(sl_no, place) AS first_sl_no,
       arg_max(process_ts, place) AS last_ts, arg_max(sl_no, place) AS last_sl_no
FROM listed GROUP BY page
