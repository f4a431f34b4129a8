WITH s AS (
  SELECT user_code, location, begin_at, begin_at + minutes * INTERVAL 1 MINUTE AS end_at, minutes
  FROM stays WHERE minutes IS NOT NULL),
f AS (
  SELECT *, CASE WHEN lag(end_at) OVER w IS NULL OR lag(end_at) OVER w <> begin_at THEN 1 ELSE 0 END AS brk
  FROM s WINDOW w AS (PARTITION BY user_code, location ORDER BY begin_at, end_at)),
r AS (
  SELECT *, sum(brk) OVER (PARTITION BY user_code, location ORDER BY begin_at, end_at, brk
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM f)
SELECT user_code, location, min(begin_at) AS begin_at, max(end_at) AS end_at, sum(minutes)::BIGINT AS minutes
FROM r GROUP BY user_code, location, run
