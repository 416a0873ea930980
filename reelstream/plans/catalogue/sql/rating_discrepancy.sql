FROM movies_metadata JOIN ratings ON id = movieid
SELECT id, title,
       vote_average AS imdb_rating,
       round(avg(rating::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS user_rating,
       count(rating) AS user_rating_count,
       round(abs(vote_average - avg(rating))::DECIMAL(30, 12), 2)::DOUBLE AS rating_difference
WHERE vote_average IS NOT NULL AND vote_count >= 100
GROUP BY id, title, vote_average
HAVING user_rating_count >= 50
ORDER BY rating_difference DESC, id
LIMIT 20
