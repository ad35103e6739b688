WITH {RECORDS},
source AS (
  SELECT post_id, post_title, user_id, user_name, user_city, min({'raw_id': raw_id, 'pos': pos}) AS first
  FROM records WHERE sync_ind IN ('N', 'P') AND castable
  GROUP BY post_id, post_title, user_id, user_name, user_city),
titles AS (
  SELECT post_id, user_id, post_title FROM source WHERE post_id IS NOT NULL AND user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY first DESC) = 1)
SELECT p.sl_no, p.post_id, CASE WHEN t.post_id IS NULL THEN p.post_title ELSE t.post_title END AS post_title,
       p.user_id, CASE WHEN t.post_id IS NULL THEN p.process_ts ELSE TIMESTAMP '2024-06-01 00:00:00' END AS process_ts
FROM post_fact p LEFT JOIN titles t ON p.post_id = t.post_id AND p.user_id = t.user_id
UNION ALL
SELECT (SELECT coalesce(max(sl_no), 0) FROM post_fact)
         + row_number() OVER (ORDER BY post_id NULLS FIRST, user_id NULLS FIRST, post_title NULLS FIRST, user_name NULLS FIRST, user_city NULLS FIRST),
       post_id, post_title, user_id, TIMESTAMP '2024-06-01 00:00:00'
FROM source s
WHERE NOT EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = s.post_id AND p.user_id = s.user_id)
