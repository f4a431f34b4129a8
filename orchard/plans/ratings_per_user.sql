SELECT user_id, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE rating > 0)::BIGINT AS n_rated,
       count(DISTINCT item_id) FILTER (WHERE rating > 0)::BIGINT AS n_items
FROM ratings GROUP BY user_id
