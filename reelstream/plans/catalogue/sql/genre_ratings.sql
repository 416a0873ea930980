FROM {{genre_entries}}
SELECT genre_name,
       count(*) AS movie_count,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating
WHERE vote_count >= 50
GROUP BY ALL
HAVING movie_count >= 20
ORDER BY avg_rating DESC NULLS FIRST, genre_name NULLS LAST
