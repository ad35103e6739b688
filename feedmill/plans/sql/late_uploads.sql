WITH named AS (
  SELECT file_path, modified_ts, TRY_CAST(regexp_extract(file_name, '^data_([0-9]+)\.json$', 1) AS BIGINT) AS n
  FROM landed_files)
SELECT file_path, make_timestamp(n * 1000000) AS name_ts, modified_ts,
       (epoch_us(modified_ts) - n * 1000000) / 1000000.0 AS delay_s
FROM named WHERE n IS NOT NULL AND (epoch_us(modified_ts) - n * 1000000) / 1000000.0 > 3600
