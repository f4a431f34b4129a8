SELECT substr(value, 1, instr(value, ',') - 1) AS label, substr(value, instr(value, ',') + 1) AS text
FROM news_lines WHERE instr(value, ',') > 0
