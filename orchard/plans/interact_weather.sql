WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL)
SELECT instant, [season * temp * atemp, season * temp * windspeed, season * hum * atemp, season * hum * windspeed]::DOUBLE[] AS interaction FROM r
