WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL)
SELECT instant, [hum, windspeed] AS sliced FROM r
