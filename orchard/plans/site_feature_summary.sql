WITH f AS (SELECT list_transform(string_split(value, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines),
g AS (SELECT f FROM f WHERE len(f) = 27 AND f[4] <> 'alchemy_category'),
parsed AS (SELECT TRY_CAST(f[2] AS BIGINT) AS urlid, f[4] AS category,
                  list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
                  TRY_CAST(f[27] AS INTEGER) AS label
           FROM g WHERE TRY_CAST(f[27] AS INTEGER) IS NOT NULL),
l AS (SELECT generate_subscripts(features, 1) - 1 AS pos, unnest(features) AS v FROM parsed)
SELECT pos::INTEGER AS pos, count(v)::BIGINT AS n, avg(v) AS mean, min(v) AS min, max(v) AS max,
       var_samp(v) AS variance, count(*) FILTER (WHERE v <> 0)::BIGINT AS nnz
FROM l GROUP BY pos
