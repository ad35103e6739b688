WITH {RECORDS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) AS rn,
         count(*) OVER (PARTITION BY post_id, user_id) AS deliveries,
         min(raw_id) OVER (PARTITION BY post_id, user_id) AS first_raw_id,
         max(raw_id) OVER (PARTITION BY post_id, user_id) AS last_raw_id
  FROM accepted)
SELECT post_id, user_id, post_title, deliveries, first_raw_id, last_raw_id FROM ranked WHERE rn = 1
