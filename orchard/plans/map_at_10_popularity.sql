WITH truth AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE rating > 0),
pop AS (SELECT item_id, row_number() OVER (ORDER BY count(*) DESC, item_id) AS rank
        FROM ratings WHERE rating > 0 GROUP BY item_id QUALIFY rank <= 10),
sizes AS (SELECT user_id, count(*) AS size FROM truth GROUP BY user_id),
hits AS (SELECT t.user_id, p.rank, row_number() OVER (PARTITION BY t.user_id ORDER BY p.rank) AS so_far
         FROM truth t JOIN pop p USING (item_id)),
per AS (SELECT user_id, sum(so_far / rank) AS s FROM hits GROUP BY user_id),
ap AS (SELECT coalesce(p.s, 0.0) / least(s.size, 10) AS ap FROM sizes s LEFT JOIN per p USING (user_id))
SELECT count(*)::BIGINT AS n_users, avg(ap) AS map FROM ap
