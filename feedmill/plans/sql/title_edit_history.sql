WITH {RECORDS},
firsts AS (SELECT post_id, user_id, post_title AS first_title FROM accepted
           QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id, pos) = 1),
lasts AS (SELECT post_id, user_id, post_title AS last_title FROM accepted
          QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) = 1),
versions AS (SELECT post_id, user_id, count(DISTINCT post_title) AS versions FROM accepted GROUP BY post_id, user_id)
SELECT v.post_id, v.user_id, v.versions, f.first_title, l.last_title
FROM versions v JOIN firsts f USING (post_id, user_id) JOIN lasts l USING (post_id, user_id)
WHERE v.versions >= 2
