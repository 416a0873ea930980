FROM movies_metadata
SELECT id, title, release_date, budget, revenue, revenue - budget AS profit
WHERE budget > 0 AND revenue > 0
ORDER BY revenue DESC, id
LIMIT 10
