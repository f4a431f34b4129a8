SELECT user_id, item_id, rated_at,
       CASE WHEN rating IS NULL THEN NULL WHEN rating > 0 THEN rating ELSE 3.0 END::DOUBLE AS rating
FROM ratings
