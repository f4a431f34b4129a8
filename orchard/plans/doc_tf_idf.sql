WITH p AS (SELECT DISTINCT substr(value, 1, instr(value, '.txt' || chr(9)) - 1) AS name,
                  substr(value, instr(value, '.txt' || chr(9)) + 5) AS text
           FROM doc_lines WHERE instr(value, '.txt' || chr(9)) > 0),
toks AS (SELECT name, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p),
counts AS (SELECT name, token, count(*) AS count FROM (SELECT name, unnest(tokens) AS token FROM toks) GROUP BY name, token),
dfs AS (SELECT token, count(*) AS df FROM counts GROUP BY token),
n AS (SELECT count(DISTINCT name) AS n FROM p)
SELECT name, token, count::BIGINT AS count, df::BIGINT AS df, count * ln((n.n + 1.0) / (df + 1.0)) AS tfidf
FROM counts JOIN dfs USING (token), n
