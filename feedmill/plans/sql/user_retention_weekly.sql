WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', process_ts) AS DATE) AS week FROM post_changes
  WHERE change = 'insert' AND post_id IS NOT NULL AND user_id IS NOT NULL),
authors AS (SELECT user_id, min(week) AS cohort_week FROM active GROUP BY user_id),
cohorts AS (SELECT cohort_week, count(*) AS cohort_users FROM authors GROUP BY cohort_week),
grid AS (SELECT *, CAST(unnest(range(0, (date_diff('day', cohort_week, (SELECT max(week) FROM active)) // 7) + 1)) AS INTEGER) AS weeks_later FROM cohorts)
SELECT cohort_week, weeks_later, cohort_users,
       (SELECT count(*) FROM active a JOIN authors u USING (user_id)
        WHERE u.cohort_week = g.cohort_week AND a.week = g.cohort_week + 7 * g.weeks_later) AS active_users
FROM grid g
