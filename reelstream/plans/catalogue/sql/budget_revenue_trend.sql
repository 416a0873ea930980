FROM movies_metadata JOIN credits USING (id)
SELECT year(release_date)::INT AS release_year,
       count(*) AS movie_count,
       round(avg(budget)::DECIMAL(30, 5))::BIGINT AS avg_budget,
       round(avg(revenue)::DECIMAL(30, 5))::BIGINT AS avg_revenue,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_critic_rating,
       '$' || ((avg_budget + 500000) // 1000000) || 'M' AS budget_label,
       '$' || ((avg_revenue + 500000) // 1000000) || 'M' AS revenue_label
WHERE release_year BETWEEN 1980 AND 2020 AND budget > 0 AND revenue > 0
GROUP BY release_year
HAVING movie_count >= 5
ORDER BY release_year
