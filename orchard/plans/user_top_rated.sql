WITH mine AS (SELECT item_id, arg_max(rating, (rated_at, rating)) AS rating
              FROM ratings WHERE user_id = 1 AND rating > 0 GROUP BY item_id),
ranked AS (SELECT row_number() OVER (ORDER BY rating DESC, item_id) AS rank, item_id, rating FROM mine)
SELECT r.rank::INTEGER AS rank, r.item_id, r.rating, t.title
FROM ranked r LEFT JOIN titles t USING (item_id) WHERE r.rank <= 10
