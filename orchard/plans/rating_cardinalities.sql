SELECT count(*)::BIGINT AS n_rows,
       count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT item_id)::BIGINT AS n_items,
       count(*) FILTER (WHERE rating > 0)::BIGINT AS n_rated,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating > 0))::BIGINT AS n_pairs,
       (SELECT count(*) FROM (SELECT DISTINCT item_id FROM ratings) r
         WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.item_id = r.item_id))::BIGINT AS n_unknown_items,
       (SELECT count(*) FROM titles)::BIGINT AS n_titles
FROM ratings
