SELECT CAST(date_trunc('month', rated_at) AS DATE) AS month, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE rating > 0)::BIGINT AS n_rated,
       count(*) FILTER (WHERE rating <= 0)::BIGINT AS n_markers,
       count(*) FILTER (WHERE rating IS NULL)::BIGINT AS n_null,
       count(*) FILTER (WHERE rating <= 0) / count(*) AS marker_share,
       avg(rating) FILTER (WHERE rating > 0) AS mean_rating
FROM ratings GROUP BY 1
