WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals)
SELECT instant, CASE WHEN hum IS NULL THEN NULL WHEN hum > 0.5 THEN 1.0 ELSE 0.0 END::DOUBLE AS humid FROM r
