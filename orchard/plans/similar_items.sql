WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v, label, sqrt(list_dot_product(embedding::DOUBLE[], embedding::DOUBLE[])) AS nv FROM embeddings),
q AS (SELECT * FROM e WHERE label = 0 AND nv > 0),
c AS (SELECT * FROM e WHERE nv > 0),
s AS (SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v) / (q.nv * c.nv) AS cosine
      FROM q JOIN c ON q.vec_id <> c.vec_id),
r AS (SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id)::INTEGER AS rank, vec_id, cosine FROM s)
SELECT query_id, rank, vec_id, cosine FROM r WHERE rank <= 10
