FROM {{company_entries}}
SELECT company_name,
       count(*) AS movie_count,
       round(avg(revenue)::DECIMAL(30, 5))::BIGINT AS avg_revenue,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating,
       sum(revenue)::BIGINT AS total_revenue
WHERE revenue > 0
GROUP BY ALL
HAVING movie_count >= 5
ORDER BY total_revenue DESC, company_name NULLS LAST
LIMIT 15
