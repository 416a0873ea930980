FROM movies_metadata
SELECT original_language,
       count(*) AS movie_count,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating,
       round(avg(revenue)::DECIMAL(30, 5))::BIGINT AS avg_revenue,
       sum(revenue)::BIGINT AS total_revenue
WHERE original_language IS NOT NULL AND revenue > 0
GROUP BY ALL
HAVING movie_count >= 10
ORDER BY total_revenue DESC, original_language
LIMIT 15
