WITH e AS (SELECT substr(value, 1, instr(value, ' ') - 1) AS word, substr(value, instr(value, ' ') + 1) AS path
           FROM mail_index WHERE instr(value, ' ') > 0),
p AS (SELECT word, string_split(path, '/') AS parts FROM e WHERE path <> '')
SELECT parts[3] AS folder, parts[4] AS file, max(CASE WHEN lower(word) = 'spam' THEN 1 ELSE 0 END)::INTEGER AS label,
       count(*)::BIGINT AS n_lines
FROM p WHERE len(parts) >= 4 GROUP BY 1, 2
