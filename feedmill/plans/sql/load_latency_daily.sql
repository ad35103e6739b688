WITH named AS (
  SELECT insert_ts, TRY_CAST(regexp_extract(filename, 'data_([0-9]+)\.json$', 1) AS BIGINT) AS n
  FROM raw_docs),
delays AS (
  SELECT CAST(insert_ts AS DATE) AS load_date,
         (epoch_us(insert_ts) - n * 1000000) / 1000000.0 AS delay_s
  FROM named WHERE n IS NOT NULL)
SELECT load_date, count(*) AS documents, min(delay_s) AS min_delay_s, avg(delay_s) AS avg_delay_s,
       max(delay_s) AS max_delay_s
FROM delays GROUP BY load_date
