WITH parts AS (SELECT string_split(release_date, '-') AS p FROM titles WHERE release_date IS NOT NULL),
years AS (SELECT CAST(p[3] AS INTEGER) AS year FROM parts
          WHERE len(p) = 3 AND regexp_full_match(p[3], '[0-9]+'))
SELECT (1998 - year)::INTEGER AS age, count(*)::BIGINT AS n FROM years GROUP BY 1
