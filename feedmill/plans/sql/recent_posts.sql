WITH {ACTIVITY}
SELECT row_number() OVER (ORDER BY process_ts DESC, post_id ASC NULLS FIRST, user_id ASC,
                          post_title ASC NULLS FIRST, user_name ASC NULLS FIRST,
                          user_city ASC NULLS FIRST) AS rank,
       post_id, post_title, user_name, user_city, process_ts
FROM activity
