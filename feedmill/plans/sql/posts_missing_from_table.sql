WITH {RECORDS},
done AS (SELECT post_id, user_id, count(*) AS records, max(raw_id) AS last_raw_id
         FROM accepted WHERE sync_ind = 'Y' GROUP BY post_id, user_id)
SELECT d.post_id, d.user_id, d.records, d.last_raw_id FROM done d
WHERE NOT EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = d.post_id AND p.user_id = d.user_id)
