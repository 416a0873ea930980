WITH linked AS (FROM ratings JOIN links USING (movieid) WHERE rating IS NOT NULL)
SELECT id, title,
       count(rating) AS rating_count,
       count(DISTINCT userid) AS rater_count,
       round(avg(rating::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_user_rating,
       (SELECT count(direct.rating) FROM ratings direct WHERE direct.movieid = id) AS direct_count
FROM movies_metadata LEFT JOIN linked ON tmdbid = id
GROUP BY id, title
