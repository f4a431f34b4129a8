WITH f AS (SELECT list_transform(string_split(value, chr(9)), lambda x: replace(x, '"', '')) AS f FROM site_lines),
g AS (SELECT f FROM f WHERE len(f) = 27 AND f[4] <> 'alchemy_category'),
parsed AS (SELECT TRY_CAST(f[2] AS BIGINT) AS urlid, f[4] AS category,
                  list_transform(f[5:26], lambda x: CASE WHEN x = '?' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS features,
                  TRY_CAST(f[27] AS INTEGER) AS label
           FROM g WHERE TRY_CAST(f[27] AS INTEGER) IS NOT NULL),
i AS (SELECT category, row_number() OVER (ORDER BY count(*) DESC, category) - 1 AS idx, count(*) OVER () AS k
      FROM parsed GROUP BY category)
SELECT p.urlid, list_concat(list_transform(range(0, i.k - 1), lambda j: CASE WHEN j = i.idx THEN 1.0 ELSE 0.0 END),
                            [p.features[2]]) AS features, p.label::DOUBLE AS label
FROM parsed p JOIN i USING (category)
