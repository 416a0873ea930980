FROM {{genre_entries}} JOIN credits USING (id)
SELECT id, runtime, genre_name, vote_average
WHERE runtime BETWEEN 60 AND 240 AND vote_count >= 50
  AND genre_name IN ('Action', 'Drama', 'Comedy', 'Thriller', 'Romance')
