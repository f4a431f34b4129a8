WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
x AS (SELECT instant, [temp, atemp, hum, windspeed] AS x FROM r),
n AS (SELECT instant, x, list_sum(list_transform(x, lambda v: abs(v))) AS l1, list_max(list_transform(x, lambda v: abs(v))) AS li FROM x)
SELECT instant, CASE WHEN l1 = 0 THEN x ELSE list_transform(x, lambda v: v / l1) END AS l1,
                CASE WHEN li = 0 THEN x ELSE list_transform(x, lambda v: v / li) END AS linf
FROM n
