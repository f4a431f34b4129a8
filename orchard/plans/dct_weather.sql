WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
x AS (SELECT instant, [temp, atemp, hum, windspeed] AS x FROM r)
SELECT instant, list_transform(range(0, 4), lambda k: (CASE WHEN k = 0 THEN sqrt(1.0 / 4) ELSE sqrt(2.0 / 4) END) *
  list_sum(list_transform(range(0, 4), lambda n: x[n + 1] * cos(pi() * (n + 0.5) * k / 4)))) AS dct
FROM x
