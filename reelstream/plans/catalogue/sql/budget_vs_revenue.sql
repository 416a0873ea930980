WITH points AS (
    FROM {{genre_entries}} JOIN {{cast_sizes}} USING (id)
    SELECT id, genre_position, budget, revenue, vote_average, title, cast_size,
           genre_name AS primary_genre
    WHERE 1000000 < budget AND budget < revenue AND vote_count >= 100 AND vote_average > 0
      AND cast_size >= 5
    ORDER BY revenue DESC, id, genre_position
    LIMIT 200
)
SELECT *, 2 * cast_size AS marker_size, max(greatest(budget, revenue)) OVER () AS line_extent
FROM points
ORDER BY revenue DESC, id, genre_position
