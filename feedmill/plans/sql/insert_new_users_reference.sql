WITH {RECORDS}
SELECT DISTINCT user_id, user_name, user_city FROM records
WHERE sync_ind IN ('N', 'P') AND castable
  AND user_id NOT IN (SELECT user_id FROM user_dim)
