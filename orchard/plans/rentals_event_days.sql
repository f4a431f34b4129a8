WITH once AS (SELECT DISTINCT instant, dteday, station_id, season, workingday, hr, cnt FROM rentals),
expected AS (
  SELECT *, median(cnt) OVER (PARTITION BY station_id, season, workingday, hr) AS expected FROM once
),
spread AS (
  SELECT *, median(abs(cnt - expected)) OVER (PARTITION BY station_id, season, workingday, hr) AS spread FROM expected
),
scored AS (
  SELECT dteday, CASE WHEN spread > 0 THEN 0.6745::DOUBLE * (cnt - expected) / spread END AS deviation FROM spread
)
SELECT dteday, count(*) AS n_records, count(*) FILTER (deviation > 3.5) AS n_high,
  count(*) FILTER (deviation < -3.5) AS n_low, median(deviation) AS deviation
FROM scored GROUP BY dteday
