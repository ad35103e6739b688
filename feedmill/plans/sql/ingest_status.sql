WITH marked AS (
  SELECT l.*, EXISTS (SELECT 1 FROM raw_docs r WHERE r.filename = l.file_path) AS loaded,
         coalesce(json_valid(content), false) AS valid
  FROM landed_files l)
SELECT count(*) AS files_staged,
       count(*) FILTER (WHERE loaded) AS files_loaded,
       count(*) FILTER (WHERE NOT loaded AND valid) AS files_waiting,
       count(*) FILTER (WHERE NOT loaded AND NOT valid) AS files_failed,
       CAST(coalesce(sum(byte_size) FILTER (WHERE NOT loaded AND valid), 0) AS BIGINT) AS bytes_waiting,
       (SELECT max(insert_ts) FROM raw_docs) AS last_load_ts
FROM marked
