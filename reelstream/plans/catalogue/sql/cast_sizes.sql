-- The number of different names in each non-empty cast.
FROM {{cast_entries}}
SELECT id, count(DISTINCT actor_name) AS cast_size
GROUP BY id
