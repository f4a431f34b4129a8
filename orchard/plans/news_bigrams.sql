WITH p AS (SELECT substr(value, 1, instr(value, ',') - 1) AS label, substr(value, instr(value, ',') + 1) AS text
           FROM news_lines WHERE instr(value, ',') > 0),
t AS (SELECT label, text, list_filter(regexp_split_to_array(lower(text), '[ \t\r\n]+'), lambda x: x <> '') AS tokens FROM p)
SELECT label, text, list_transform(range(1, len(tokens)), lambda i: tokens[i] || ' ' || tokens[i + 1]) AS bigrams FROM t
