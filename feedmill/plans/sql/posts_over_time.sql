WITH {ACTIVITY},
bounds AS (SELECT epoch_us(min(process_ts)) AS lo, epoch_us(max(process_ts)) AS hi FROM activity),
binned AS (
  SELECT a.user_name, b.lo, b.hi - b.lo AS span,
         CAST(CASE WHEN b.hi = b.lo THEN 0
                   ELSE least(9, (epoch_us(a.process_ts) - b.lo) * 10 // (b.hi - b.lo)) END AS INTEGER) AS bin
  FROM activity a, bounds b WHERE a.process_ts IS NOT NULL)
SELECT bin, make_timestamp(lo + bin * span // 10) AS bin_start, user_name, count(*) AS posts
FROM binned GROUP BY bin, lo, span, user_name
