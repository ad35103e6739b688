WITH {RECORDS},
firsts AS (SELECT user_id, CAST(insert_ts AS DATE) AS day FROM accepted
           QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY raw_id, pos) = 1)
SELECT day, count(*) AS new_users FROM firsts GROUP BY day
