WITH {RECORDS},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY raw_id, pos) AS rn FROM accepted)
SELECT user_id, user_name, user_city, raw_id AS first_raw_id FROM ranked WHERE rn = 1
