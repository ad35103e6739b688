WITH {RECORDS}
SELECT raw_id, pos, is_object, castable, post_id, post_title, user_id, user_name, user_city
FROM records
