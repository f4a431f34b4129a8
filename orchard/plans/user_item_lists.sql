SELECT user_id, list_sort(list(DISTINCT item_id)) AS items, count(DISTINCT item_id)::INTEGER AS n_items
FROM ratings WHERE rating > 0 GROUP BY user_id
