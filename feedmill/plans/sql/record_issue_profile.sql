WITH {RECORDS},
flags AS (
  SELECT json_type(e) = 'NULL' AS null_element,
         is_object AND pt IS NULL AS post_id_missing,
         is_object AND pt = 'NULL' AS post_id_null,
         is_object AND pt = 'VARCHAR' AS post_id_string,
         post_bad AS post_id_uncastable,
         is_object AND json_type(e, '$.user') = 'OBJECT' AND ut IS NULL AS user_id_missing,
         is_object AND json_type(e, '$.user') = 'OBJECT' AND ut = 'NULL' AS user_id_null,
         is_object AND json_type(e, '$.user') = 'OBJECT' AND ut = 'VARCHAR' AS user_id_string,
         user_bad AS user_id_uncastable,
         is_object AND coalesce(json_type(e, '$.user'), 'NULL') = 'NULL' AS user_missing_or_null,
         is_object AND post_title IS NULL AS title_null,
         is_object AND post_title = '' AS title_empty,
         is_object AND regexp_matches(post_title, '^\s|\s$') AS title_padded,
         is_object AND length(post_title) > 1000 AS title_long,
         is_object AND json_type(e, '$.user') = 'OBJECT'
           AND coalesce(json_type(e, '$.user.name'), 'NULL') = 'NULL' AS name_null,
         is_object AND json_type(e, '$.user') = 'OBJECT'
           AND coalesce(json_type(e, '$.user.city'), 'NULL') = 'NULL' AS city_null
  FROM records),
counts AS (
  SELECT 'not_array' AS issue,
         (SELECT count(*) FROM raw_docs
          WHERE coalesce(json_type(CAST(json_file AS JSON)), '') <> 'ARRAY') AS elements
  UNION ALL
  SELECT unnest(['null_element', 'post_id_missing', 'post_id_null', 'post_id_string',
                 'post_id_uncastable', 'user_id_missing', 'user_id_null', 'user_id_string',
                 'user_id_uncastable', 'user_missing_or_null', 'title_null', 'title_empty',
                 'title_padded', 'title_long', 'name_null', 'city_null']),
         unnest([count(*) FILTER (WHERE null_element), count(*) FILTER (WHERE post_id_missing),
                 count(*) FILTER (WHERE post_id_null), count(*) FILTER (WHERE post_id_string),
                 count(*) FILTER (WHERE post_id_uncastable), count(*) FILTER (WHERE user_id_missing),
                 count(*) FILTER (WHERE user_id_null), count(*) FILTER (WHERE user_id_string),
                 count(*) FILTER (WHERE user_id_uncastable), count(*) FILTER (WHERE user_missing_or_null),
                 count(*) FILTER (WHERE title_null), count(*) FILTER (WHERE title_empty),
                 count(*) FILTER (WHERE title_padded), count(*) FILTER (WHERE title_long),
                 count(*) FILTER (WHERE name_null), count(*) FILTER (WHERE city_null)])
  FROM flags)
SELECT issue, elements FROM counts WHERE elements > 0
