WITH {RECORDS},
pairs AS (SELECT DISTINCT user_id, user_name, user_city FROM accepted),
stored AS (SELECT * FROM user_dim WHERE user_id IS NOT NULL),
unstored AS (
  SELECT p.user_id, count(*) AS unstored_pairs FROM pairs p
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.user_id = p.user_id
                    AND s.user_name IS NOT DISTINCT FROM p.user_name
                    AND s.user_city IS NOT DISTINCT FROM p.user_city)
  GROUP BY p.user_id),
seen AS (SELECT user_id, count(*) AS seen_pairs FROM pairs GROUP BY user_id),
lasts AS (SELECT user_id, user_name AS last_name, user_city AS last_city FROM accepted
          QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raw_id DESC, pos DESC) = 1),
stored_rows AS (SELECT user_id, count(*) AS stored_rows FROM stored GROUP BY user_id)
SELECT r.user_id, r.stored_rows, s.seen_pairs, u.unstored_pairs, l.last_name, l.last_city
FROM stored_rows r JOIN unstored u USING (user_id) JOIN seen s USING (user_id) JOIN lasts l USING (user_id)
