WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals),
e AS (SELECT cnt::DOUBLE AS y, registered * 1.25 AS p FROM r)
SELECT count(*)::BIGINT AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) AS r2,
       avg(CASE WHEN p > -1 AND y > -1 THEN (ln(y + 1) - ln(p + 1)) ^ 2 END) AS msle,
       sqrt(avg(CASE WHEN p > -1 AND y > -1 THEN (ln(y + 1) - ln(p + 1)) ^ 2 END)) AS rmsle,
       count(*) FILTER (WHERE NOT (p > -1 AND y > -1))::BIGINT AS n_invalid
FROM e
