SELECT rating, count(*)::BIGINT AS n FROM ratings GROUP BY rating
