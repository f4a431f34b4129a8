WITH p AS (SELECT substr(value, 1, instr(value, ',') - 1) AS label, substr(value, instr(value, ',') + 1) AS text
           FROM news_lines WHERE instr(value, ',') > 0),
t AS (SELECT label, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p),
l AS (SELECT CAST(label AS INTEGER) AS label, text, tokens FROM t WHERE regexp_full_match(label, '[0-9]')),
occ AS (SELECT label, unnest(tokens) AS token FROM l),
vocab AS (SELECT token FROM occ GROUP BY token ORDER BY count(*) DESC, token LIMIT 500),
v AS (SELECT count(*) AS v FROM vocab),
nc AS (SELECT label AS c, count(*) AS n_c FROM l GROUP BY label),
tot AS (SELECT count(*) AS n, count(DISTINCT label) AS k FROM l),
prior AS (SELECT c, ln((n_c + 1.0) / (tot.n + tot.k)) AS prior FROM nc, tot),
cnt AS (SELECT label AS c, token, count(*) AS n FROM occ WHERE token IN (SELECT token FROM vocab) GROUP BY 1, 2),
nct AS (SELECT g.c, g.token, coalesce(cnt.n, 0) AS n FROM (SELECT c, token FROM nc CROSS JOIN vocab) g
        LEFT JOIN cnt USING (c, token)),
ncs AS (SELECT c, sum(n) AS total FROM nct GROUP BY c),
w AS (SELECT nct.c, nct.token, ln((nct.n + 1.0) / (ncs.total + v.v)) AS w FROM nct JOIN ncs USING (c), v),
d AS (SELECT DISTINCT label, text, tokens FROM l),
x AS (SELECT label, text, token, count(*) AS x FROM (SELECT label, text, unnest(tokens) AS token FROM d)
      WHERE token IN (SELECT token FROM vocab) GROUP BY 1, 2, 3),
s AS (SELECT x.label, x.text, w.c, sum(x.x * w.w) AS s FROM x JOIN w USING (token) GROUP BY 1, 2, 3),
sc AS (SELECT d.label, d.text, p.c, p.prior + coalesce(s.s, 0.0) AS score
       FROM d CROSS JOIN prior p LEFT JOIN s ON s.label = d.label AND s.text = d.text AND s.c = p.c)
SELECT label, text, arg_max(c, (score, -c))::INTEGER AS prediction, max(score) AS score FROM sc GROUP BY label, text
