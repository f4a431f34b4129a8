WITH p AS (SELECT DISTINCT substr(value, 1, instr(value, '.txt' || chr(9)) - 1) AS name,
                  substr(value, instr(value, '.txt' || chr(9)) + 5) AS text
           FROM doc_lines WHERE instr(value, '.txt' || chr(9)) > 0)
SELECT name, substr(name, 1, 1) AS class, text FROM p
