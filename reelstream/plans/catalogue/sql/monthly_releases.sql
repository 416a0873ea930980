FROM movies_metadata
SELECT month(release_date)::INT AS release_month,
       rpad(monthname(release_date), 9, ' ') AS month_name,
       count(*) AS movies_released,
       round(avg(vote_average::DECIMAL(18, 6))::DECIMAL(30, 12), 2)::DOUBLE AS avg_rating
WHERE release_month IS NOT NULL
GROUP BY ALL
ORDER BY release_month
