WITH {RECORDS},
stored AS (
  SELECT post_id, user_id, min(sl_no) AS sl_no, max(process_ts) AS process_ts FROM post_fact
  WHERE post_id IS NOT NULL AND user_id IS NOT NULL GROUP BY post_id, user_id),
titles AS (
  SELECT post_id, user_id, post_title FROM post_fact
  QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY process_ts DESC, sl_no DESC) = 1),
delivered AS (
  SELECT post_id, user_id, post_title FROM accepted WHERE sync_ind = 'Y'
  QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) = 1)
SELECT coalesce(s.sl_no, (SELECT max(sl_no) FROM post_fact)
         + row_number() OVER (PARTITION BY s.sl_no IS NULL ORDER BY d.post_id, d.user_id)) AS sl_no,
       coalesce(s.post_id, d.post_id) AS post_id, CASE WHEN d.post_id IS NULL THEN t.post_title ELSE d.post_title END AS post_title,
       coalesce(s.user_id, d.user_id) AS user_id, coalesce(s.process_ts, TIMESTAMP '2024-06-01 00:00:00') AS process_ts
FROM stored s FULL JOIN delivered d ON s.post_id = d.post_id AND s.user_id = d.user_id
LEFT JOIN titles t ON t.post_id = s.post_id AND t.user_id = s.user_id
