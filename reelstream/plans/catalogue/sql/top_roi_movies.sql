FROM movies_metadata
SELECT id, title, budget, revenue,
       ((20000 * revenue::HUGEINT + budget) // (2 * budget)) / 100 AS roi_percentage
WHERE budget > 1000000 AND revenue > budget
ORDER BY revenue / budget DESC, id
LIMIT 15
