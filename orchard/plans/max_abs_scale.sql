WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
m AS (SELECT max(abs(temp)) m1, max(abs(atemp)) m2, max(abs(hum)) m3, max(abs(windspeed)) m4 FROM r)
SELECT instant, [CASE WHEN m1 = 0 THEN 0.0 ELSE temp / m1 END, CASE WHEN m2 = 0 THEN 0.0 ELSE atemp / m2 END,
                 CASE WHEN m3 = 0 THEN 0.0 ELSE hum / m3 END, CASE WHEN m4 = 0 THEN 0.0 ELSE windspeed / m4 END] AS scaled
FROM r, m
