WITH f AS (SELECT list_transform(string_split(value, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines),
g AS (SELECT f FROM f WHERE len(f) = 27 AND f[4] <> 'alchemy_category'),
parsed AS (SELECT TRY_CAST(f[2] AS BIGINT) AS urlid, f[4] AS category,
                  list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
                  TRY_CAST(f[27] AS INTEGER) AS label
           FROM g WHERE TRY_CAST(f[27] AS INTEGER) IS NOT NULL),
r AS (SELECT features[2] AS score, label FROM parsed WHERE features[2] IS NOT NULL),
tot AS (SELECT count(*) FILTER (WHERE label = 1) AS pn, count(*) FILTER (WHERE label <> 1) AS nn FROM r),
t AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM r GROUP BY score),
c AS (SELECT row_number() OVER (ORDER BY score DESC) AS i, sum(pos) OVER (ORDER BY score DESC) AS tp,
             sum(neg) OVER (ORDER BY score DESC) AS fp FROM t),
pts AS (SELECT i, fp / tot.nn AS fpr, tp / tot.pn AS tpr, tp / tot.pn AS rec, tp / (tp + fp) AS prec FROM c, tot),
roc AS (SELECT 0 AS i, 0.0 AS x, 0.0 AS y UNION ALL SELECT i, fpr, tpr FROM pts
        UNION ALL SELECT (SELECT max(i) + 1 FROM pts), 1.0, 1.0),
pr AS (SELECT 0 AS i, 0.0 AS x, (SELECT prec FROM pts WHERE i = 1) AS y UNION ALL SELECT i, rec, prec FROM pts),
roc_a AS (SELECT sum((x - px) * (y + py) / 2) AS a FROM (SELECT x, y, lag(x) OVER (ORDER BY i) AS px, lag(y) OVER (ORDER BY i) AS py FROM roc) WHERE px IS NOT NULL),
pr_a AS (SELECT sum((x - px) * (y + py) / 2) AS a FROM (SELECT x, y, lag(x) OVER (ORDER BY i) AS px, lag(y) OVER (ORDER BY i) AS py FROM pr) WHERE px IS NOT NULL)
SELECT CASE WHEN tot.pn = 0 OR tot.nn = 0 THEN NULL ELSE roc_a.a END AS auc_roc,
       CASE WHEN tot.pn = 0 OR tot.nn = 0 THEN NULL ELSE pr_a.a END AS auc_pr
FROM tot, roc_a, pr_a
