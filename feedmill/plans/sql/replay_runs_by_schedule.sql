WITH {RECORDS},
timed AS (
  SELECT *, make_timestamp(((epoch_us(insert_ts) + 299999999) // 300000000) * 300000000) AS run_ts
  FROM accepted),
keys AS (
  SELECT post_id, user_id, min(run_ts) AS first_run, max(run_ts) AS process_ts
  FROM timed GROUP BY post_id, user_id),
lasts AS (
  SELECT post_id, user_id, post_title FROM timed
  QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY run_ts DESC, raw_id DESC, pos DESC) = 1)
SELECT row_number() OVER (ORDER BY k.first_run, k.post_id, k.user_id) AS sl_no,
       k.post_id, l.post_title, k.user_id, k.process_ts
FROM keys k JOIN lasts l USING (post_id, user_id)
