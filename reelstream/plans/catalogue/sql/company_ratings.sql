FROM {{company_entries}} JOIN credits USING (id)
SELECT company_name,
       count(*) AS movie_count,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating,
       round(avg(revenue)::DECIMAL(30, 5))::BIGINT AS avg_revenue
WHERE vote_average > 0
GROUP BY ALL
HAVING movie_count >= 3
ORDER BY avg_rating DESC, company_name NULLS LAST
LIMIT 15
