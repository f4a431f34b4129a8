WITH r AS (SELECT DISTINCT ON (instant) * FROM rentals WHERE hum IS NOT NULL),
s AS (SELECT weathersit AS y, 1 + (hum >= 0.55)::INT + (hum >= 0.7)::INT + (hum >= 0.85)::INT AS p FROM r),
c AS (SELECT DISTINCT y AS c FROM s),
per AS (SELECT c.c, (SELECT count(*) FROM s WHERE y = c.c) AS n_label,
               (SELECT count(*) FROM s WHERE p = c.c) AS n_pred,
               (SELECT count(*) FROM s WHERE p = c.c AND y = c.c) AS correct FROM c),
f AS (SELECT n_label, correct, CASE WHEN n_pred = 0 THEN 0.0 ELSE correct / n_pred END AS pr,
             correct / n_label AS rc FROM per)
SELECT sum(correct) / sum(n_label) AS accuracy,
       sum(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END * n_label) / sum(n_label) AS weighted_f1,
       1 - sum(CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END * n_label) / sum(n_label) AS one_minus_f1
FROM f
