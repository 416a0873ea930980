FROM movies_metadata ORDER BY id LIMIT 10
