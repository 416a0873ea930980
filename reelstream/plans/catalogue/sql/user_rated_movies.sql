FROM movies_metadata JOIN ratings ON id = movieid
SELECT id, title, release_date,
       round(avg(rating::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_user_rating,
       count(rating) AS rating_count
GROUP BY ALL
HAVING rating_count >= 100
ORDER BY avg_user_rating DESC, id
