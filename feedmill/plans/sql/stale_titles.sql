WITH {RECORDS},
lasts AS (SELECT post_id, user_id, post_title AS last_title FROM accepted WHERE sync_ind = 'Y'
          QUALIFY row_number() OVER (PARTITION BY post_id, user_id ORDER BY raw_id DESC, pos DESC) = 1)
SELECT p.sl_no, p.post_id, p.user_id, p.post_title AS table_title, l.last_title
FROM post_fact p JOIN lasts l ON p.post_id = l.post_id AND p.user_id = l.user_id
WHERE p.post_title IS DISTINCT FROM l.last_title
