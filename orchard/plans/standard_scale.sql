WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
s AS (SELECT stddev_samp(temp) AS s1, stddev_samp(atemp) AS s2, stddev_samp(hum) AS s3, stddev_samp(windspeed) AS s4 FROM r)
SELECT instant, [CASE WHEN s1 = 0 THEN 0.0 ELSE temp / s1 END, CASE WHEN s2 = 0 THEN 0.0 ELSE atemp / s2 END,
                 CASE WHEN s3 = 0 THEN 0.0 ELSE hum / s3 END, CASE WHEN s4 = 0 THEN 0.0 ELSE windspeed / s4 END] AS scaled
FROM r, s
