WITH f AS (SELECT list_transform(string_split(value, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines),
g AS (SELECT f FROM f WHERE len(f) = 27 AND f[4] <> 'alchemy_category'),
parsed AS (SELECT TRY_CAST(f[2] AS BIGINT) AS urlid, f[4] AS category,
                  list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
                  TRY_CAST(f[27] AS INTEGER) AS label
           FROM g WHERE TRY_CAST(f[27] AS INTEGER) IS NOT NULL),
r AS (SELECT label, CASE WHEN features[2] > 2.5 THEN 1 ELSE 0 END AS p FROM parsed WHERE features[2] IS NOT NULL),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1 AND p = 1) AS tp, count(*) FILTER (WHERE label <> 1 AND p = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND p <> 1) AS fn, count(*) FILTER (WHERE label <> 1 AND p <> 1) AS tn FROM r)
SELECT n::BIGINT AS n, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, tn::BIGINT AS tn,
       CASE WHEN n = 0 THEN NULL ELSE (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall
FROM c
