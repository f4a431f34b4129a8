WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals)
SELECT instant, casual, CASE WHEN casual >= 50 THEN 3.0 WHEN casual >= 35 THEN 2.0 WHEN casual >= 18 THEN 1.0
                             WHEN casual >= 0 THEN 0.0 END::DOUBLE AS bucket FROM r
