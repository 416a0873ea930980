FROM movies_metadata JOIN ratings ON id = movieid
SELECT id, title,
       count(*) AS rating_count,
       avg(rating) AS avg_user_rating,
       max(rated_at) AS last_rated_at
WHERE rating IS NOT NULL
GROUP BY ALL
