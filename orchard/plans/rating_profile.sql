SELECT count(*)::BIGINT AS n, avg(rating) AS mean, stddev_pop(rating) AS stddev,
       max(rating) AS max_rating, min(rating) AS min_rating
FROM ratings WHERE rating > 0
