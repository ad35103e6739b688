WITH {RECORDS},
pending AS (SELECT count(*) AS n FROM raw_docs WHERE sync_ind IN ('N', 'P')),
bad AS (SELECT count(*) AS n FROM records WHERE sync_ind IN ('N', 'P') AND NOT castable),
source AS (SELECT DISTINCT post_id, post_title, user_id, user_name, user_city
           FROM records WHERE sync_ind IN ('N', 'P') AND castable),
conflicts AS (
  SELECT count(*) AS n FROM (
    SELECT s.post_id, s.user_id FROM source s
    WHERE EXISTS (SELECT 1 FROM post_fact p WHERE p.post_id = s.post_id AND p.user_id = s.user_id)
    GROUP BY s.post_id, s.user_id
    HAVING count(DISTINCT post_title) + max(CASE WHEN post_title IS NULL THEN 1 ELSE 0 END) > 1)),
outcome AS (
  SELECT CASE WHEN p.n = 0 THEN 'NONE' WHEN b.n > 0 OR c.n > 0 THEN 'FAILED' ELSE 'SUCCESS' END AS status,
         p.n AS rows_processed, b.n AS bad, c.n AS conflicts
  FROM pending p, bad b, conflicts c)
SELECT status, rows_processed,
       CASE WHEN status = 'FAILED' THEN rows_processed ELSE 0 END AS claimed_after,
       CASE WHEN status = 'NONE' THEN ''
            WHEN bad > 0 THEN 'Failed: a pending record has an id that is no number'
            WHEN conflicts > 0 THEN 'Failed: a stored post is matched by records with different titles'
            ELSE 'Processed ' || CAST(rows_processed AS VARCHAR) || ' rows' END AS message
FROM outcome
