WITH {RECORDS},
docs AS (SELECT id AS raw_id, json_type(CAST(json_file AS JSON)) <> 'ARRAY' AS refused,
                make_timestamp(((epoch_us(insert_ts) + 299999999) // 300000000) * 300000000) AS run_ts FROM raw_docs),
timed AS (SELECT a.post_id, a.user_id, d.run_ts FROM accepted a JOIN docs d USING (raw_id)),
keys AS (SELECT DISTINCT post_id, user_id, run_ts, min(run_ts) OVER (PARTITION BY post_id, user_id) AS first_run FROM timed),
users AS (SELECT user_id, min(run_ts) AS run_ts FROM timed GROUP BY user_id)
SELECT run_ts, count(*) AS documents,
       (SELECT count(*) FROM records r JOIN docs e USING (raw_id) WHERE e.run_ts = d.run_ts) AS records,
       (SELECT count(*) FROM records r JOIN docs e USING (raw_id) WHERE e.run_ts = d.run_ts)
         - (SELECT count(*) FROM timed t WHERE t.run_ts = d.run_ts) + count_if(refused) AS rejected,
       (SELECT count(*) FROM users u WHERE u.run_ts = d.run_ts) AS users_added,
       (SELECT count(*) FROM keys k WHERE k.run_ts = d.run_ts AND k.first_run = k.run_ts) AS posts_inserted,
       (SELECT count(*) FROM keys k WHERE k.run_ts = d.run_ts AND k.first_run < k.run_ts) AS posts_updated
FROM docs d GROUP BY run_ts
