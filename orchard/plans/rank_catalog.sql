WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v, label FROM embeddings WHERE embedding IS NOT NULL),
u AS (SELECT * FROM e WHERE label BETWEEN 0 AND 4),
i AS (SELECT * FROM e WHERE label BETWEEN 5 AND 9),
s AS (SELECT u.vec_id AS user_id, i.vec_id AS item_id, list_dot_product(u.v, i.v) AS score FROM u, i),
r AS (SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)::INTEGER AS rank, item_id, score FROM s)
SELECT user_id, rank, item_id, score FROM r WHERE rank <= 10
