WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL)
SELECT instant, [temp, temp * temp, temp * temp * temp, hum, temp * hum, temp * temp * hum, hum * hum,
                 temp * hum * hum, hum * hum * hum] AS expanded FROM r
