WITH {RECORDS},
-- Records as the query writes them: names in order, no spaces, and 5 for 5.0.
written AS (
  SELECT raw_id, pos, coalesce(user_id = 777, false) AS erased,
         CASE WHEN is_object THEN '{' || array_to_string(list_transform(list_sort(json_keys(e)), lambda k:
           CAST(to_json(k) AS VARCHAR) || ':' || CASE WHEN json_type(e, '$."' || k || '"') = 'OBJECT'
             THEN '{' || array_to_string(list_transform(list_sort(json_keys(e, '$."' || k || '"')), lambda n:
               CAST(to_json(n) AS VARCHAR) || ':' || regexp_replace(CAST(json_extract(e, '$."' || k || '"."' || n || '"') AS VARCHAR), '^(-?[0-9]+)\.0+$', '\1')), ',') || '}'
             ELSE regexp_replace(CAST(json_extract(e, '$."' || k || '"') AS VARCHAR), '^(-?[0-9]+)\.0+$', '\1') END), ',') || '}'
           ELSE CAST(e AS VARCHAR) END AS text
  FROM records)
SELECT raw_id AS id, count_if(erased) AS removed, count_if(NOT erased) AS remaining,
       '[' || coalesce(string_agg(text, ', ' ORDER BY pos) FILTER (NOT erased), '') || ']' AS json_file
FROM written GROUP BY raw_id HAVING count_if(erased) > 0
