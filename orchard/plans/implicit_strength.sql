SELECT user_id, item_id, rated_at,
       CASE WHEN rating IS NULL THEN NULL ELSE greatest(rating - 2.5, 0.0) END::DOUBLE AS strength
FROM ratings
