FROM ratings
SELECT userid,
       count(*) AS ratings_given,
       round(avg(rating::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating_given,
       min(rating) AS min_rating,
       max(rating) AS max_rating
GROUP BY ALL
ORDER BY ratings_given DESC, userid NULLS LAST
LIMIT 20
