FROM {{genre_entries}} JOIN {{cast_entries}} USING (id)
SELECT actor_name,
       count(*) AS high_rated_movies,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_movie_rating,
       string_agg(DISTINCT genre_name, ', ' ORDER BY genre_name) AS common_genres
WHERE vote_average >= 7.5 AND vote_count >= 100 AND actor_name IS NOT NULL
GROUP BY ALL
HAVING high_rated_movies >= 3
ORDER BY high_rated_movies DESC, avg_movie_rating DESC, actor_name
LIMIT 12
