WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings),
c AS (SELECT (row_number() OVER (ORDER BY vec_id) - 1)::INTEGER AS cid, v FROM e WHERE v IS NOT NULL ORDER BY vec_id LIMIT 10),
d AS (SELECT e.vec_id, c.cid, list_sum(list_transform(range(1, len(e.v) + 1), lambda i: (e.v[i] - c.v[i]) * (e.v[i] - c.v[i]))) AS dist
      FROM e, c),
a AS (SELECT vec_id, (arg_min(cid, (dist, cid)) FILTER (WHERE dist IS NOT NULL))::INTEGER AS cluster, min(dist) AS distance FROM d GROUP BY vec_id)
SELECT vec_id, cluster, distance FROM a
