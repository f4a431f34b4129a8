WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
m AS (SELECT min(temp) a1, max(temp) b1, min(atemp) a2, max(atemp) b2, min(hum) a3, max(hum) b3,
             min(windspeed) a4, max(windspeed) b4 FROM r)
SELECT instant, [CASE WHEN b1 = a1 THEN 0.5 ELSE (temp - a1) / (b1 - a1) END,
                 CASE WHEN b2 = a2 THEN 0.5 ELSE (atemp - a2) / (b2 - a2) END,
                 CASE WHEN b3 = a3 THEN 0.5 ELSE (hum - a3) / (b3 - a3) END,
                 CASE WHEN b4 = a4 THEN 0.5 ELSE (windspeed - a4) / (b4 - a4) END] AS scaled
FROM r, m
