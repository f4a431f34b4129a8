WITH p AS (SELECT DISTINCT substr(value, 1, instr(value, '.txt' || chr(9)) - 1) AS name,
                  substr(value, instr(value, '.txt' || chr(9)) + 5) AS text
           FROM doc_lines WHERE instr(value, '.txt' || chr(9)) > 0),
toks AS (SELECT name, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p),
counts AS (SELECT name, token, count(*) AS count FROM (SELECT name, unnest(tokens) AS token FROM toks) GROUP BY name, token),
stop AS (SELECT token FROM counts GROUP BY token ORDER BY count(*) DESC, token LIMIT 20),
docs AS (SELECT name, flatten(list(tokens ORDER BY text)) AS tokens FROM toks GROUP BY name),
sl AS (SELECT list(token) AS words FROM stop),
kept AS (SELECT name, list_filter(tokens, lambda x: NOT list_contains(sl.words, x)) AS tokens FROM docs, sl)
SELECT name, tokens FROM kept WHERE len(tokens) > 0
