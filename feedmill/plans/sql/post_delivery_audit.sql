WITH ids AS (
  SELECT log_id, run_timestamp, unnest(affected_post_ids) AS post_id
  FROM run_log WHERE status = 'SUCCESS')
SELECT post_id, count(*) AS times_logged, count(DISTINCT log_id) AS runs,
       max(run_timestamp) AS last_logged_at
FROM ids WHERE post_id IS NOT NULL GROUP BY post_id
