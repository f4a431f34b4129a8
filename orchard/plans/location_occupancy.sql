-- Every minute-exact start is a moment at which the number of present users can be largest.
WITH s AS (
  SELECT DISTINCT location, user_code, begin_at AS b, begin_at + to_minutes(minutes) AS e FROM stays WHERE minutes > 0
),
h AS (
  SELECT location, user_code, hour, greatest(b, hour) AS b, least(e, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', b), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM s)
),
peaks AS (
  SELECT location, hour, max(n) AS peak FROM (
    SELECT p.location, p.hour, p.b, count(DISTINCT q.user_code) AS n
    FROM (SELECT DISTINCT location, hour, b FROM h) p
    JOIN h q ON p.location = q.location AND p.hour = q.hour AND q.b <= p.b AND p.b < q.e
    GROUP BY ALL
  ) GROUP BY ALL
),
bounds AS (
  SELECT location, hour, user_code, t, lead(t) OVER (PARTITION BY location, hour, user_code ORDER BY t) AS next
  FROM (SELECT location, hour, user_code, b AS t FROM h UNION SELECT location, hour, user_code, e FROM h)
),
times AS (
  SELECT location, hour, count(DISTINCT user_code) AS n_users, sum(epoch(next) - epoch(t)) / 60 AS user_minutes
  FROM bounds WHERE EXISTS (
    SELECT 1 FROM h WHERE h.location = bounds.location AND h.hour = bounds.hour AND h.user_code = bounds.user_code AND h.b <= t AND next <= h.e
  ) GROUP BY ALL
)
SELECT location, hour, n_users, user_minutes, peak FROM times JOIN peaks USING (location, hour)
