WITH p AS (SELECT substr(value, 1, instr(value, ',') - 1) AS label, substr(value, instr(value, ',') + 1) AS text
           FROM news_lines WHERE instr(value, ',') > 0),
t AS (SELECT label, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p),
l AS (SELECT row_number() OVER () AS line, tokens FROM t),
occ AS (SELECT line, unnest(tokens) AS token FROM l)
SELECT token, count(DISTINCT line)::BIGINT AS n_docs, count(*)::BIGINT AS n_occ FROM occ GROUP BY token
