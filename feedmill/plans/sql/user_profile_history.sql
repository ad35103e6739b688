WITH {RECORDS},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY insert_ts, raw_id, pos) AS nth FROM accepted),
marked AS (
  SELECT *, nth = 1 OR user_name IS DISTINCT FROM lag(user_name) OVER w OR user_city IS DISTINCT FROM lag(user_city) OVER w AS starts
  FROM numbered WINDOW w AS (PARTITION BY user_id ORDER BY nth)),
versioned AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY nth) AS version FROM marked),
versions AS (
  SELECT user_id, version, any_value(user_name) AS user_name, any_value(user_city) AS user_city,
         min(insert_ts) AS valid_from, count(*) AS records
  FROM versioned GROUP BY user_id, version)
SELECT user_id, version, user_name, user_city, valid_from,
       lead(valid_from) OVER (PARTITION BY user_id ORDER BY version) AS valid_to, records
FROM versions
