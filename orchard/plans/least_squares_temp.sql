WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals),
b AS (SELECT sum(temp * cnt) / sum(temp * temp) AS b FROM r)
SELECT count(*)::BIGINT AS n, any_value(b.b) AS coefficient,
       sqrt(sum((cnt - b.b * temp) ^ 2) / count(*)) AS rmse,
       1 - sum((cnt - b.b * temp) ^ 2) / (var_pop(cnt) * count(*)) AS r2_centered
FROM r, b
