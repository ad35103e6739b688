WITH {ACTIVITY},
kept AS (SELECT * FROM activity WHERE user_name = 'Daily Dispatch Relay' AND process_ts IS NOT NULL),
bounds AS (SELECT epoch_us(min(process_ts)) AS lo, epoch_us(max(process_ts)) AS hi FROM kept),
binned AS (
  SELECT b.lo, b.hi - b.lo AS span,
         CAST(CASE WHEN b.hi = b.lo THEN 0
                   ELSE least(9, (epoch_us(k.process_ts) - b.lo) * 10 // (b.hi - b.lo)) END AS INTEGER) AS bin
  FROM kept k, bounds b)
SELECT bin, make_timestamp(lo + bin * span // 10) AS bin_start, count(*) AS posts
FROM binned GROUP BY bin, lo, span
