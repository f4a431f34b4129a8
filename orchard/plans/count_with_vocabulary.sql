WITH p AS (SELECT DISTINCT substr(value, 1, instr(value, '.txt' || chr(9)) - 1) AS name,
                  substr(value, instr(value, '.txt' || chr(9)) + 5) AS text
           FROM doc_lines WHERE instr(value, '.txt' || chr(9)) > 0),
toks AS (SELECT name, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p),
counts AS (SELECT name, token, count(*) AS count FROM (SELECT name, unnest(tokens) AS token FROM toks) GROUP BY name, token),
vocab AS (SELECT token, (row_number() OVER (ORDER BY count(*) DESC, token) - 1)::INTEGER AS term_index
          FROM counts GROUP BY token QUALIFY term_index < 100)
SELECT c.name, v.term_index, v.token, c.count::BIGINT AS count FROM counts c JOIN vocab v USING (token)
