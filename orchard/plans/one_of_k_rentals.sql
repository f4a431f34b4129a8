WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
v AS (SELECT list_sort(list(DISTINCT season::VARCHAR)) AS c1, list_sort(list(DISTINCT yr::VARCHAR)) AS c2,
             list_sort(list(DISTINCT mnth::VARCHAR)) AS c3, list_sort(list(DISTINCT hr::VARCHAR)) AS c4,
             list_sort(list(DISTINCT holiday::VARCHAR)) AS c5, list_sort(list(DISTINCT weekday::VARCHAR)) AS c6,
             list_sort(list(DISTINCT workingday::VARCHAR)) AS c7, list_sort(list(DISTINCT weathersit::VARCHAR)) AS c8 FROM r)
SELECT instant, list_concat(
  list_transform(c1, lambda x: CASE WHEN x = season::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c2, lambda x: CASE WHEN x = yr::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c3, lambda x: CASE WHEN x = mnth::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c4, lambda x: CASE WHEN x = hr::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c5, lambda x: CASE WHEN x = holiday::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c6, lambda x: CASE WHEN x = weekday::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c7, lambda x: CASE WHEN x = workingday::VARCHAR THEN 1.0 ELSE 0.0 END),
  list_transform(c8, lambda x: CASE WHEN x = weathersit::VARCHAR THEN 1.0 ELSE 0.0 END),
  [temp, atemp, hum, windspeed])::DOUBLE[] AS features
FROM r, v
