WITH f AS (SELECT regexp_split_to_array(regexp_replace(value, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
           FROM edge_lines WHERE NOT starts_with(value, '#')),
e AS (SELECT TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst FROM f
      WHERE len(f) >= 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+'))
SELECT src, dst FROM e WHERE src IS NOT NULL AND dst IS NOT NULL
