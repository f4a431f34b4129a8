SELECT user_id, (row_number() OVER (ORDER BY user_id) - 1)::BIGINT AS idx
FROM (SELECT DISTINCT user_id FROM ratings)
