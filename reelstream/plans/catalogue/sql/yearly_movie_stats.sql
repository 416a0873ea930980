FROM movies_metadata
SELECT year(release_date)::INT AS release_year,
       count(*) AS movie_count,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating,
       min(budget) AS min_budget,
       max(revenue) AS max_revenue
WHERE release_year IS NOT NULL
GROUP BY ALL
ORDER BY release_year DESC
