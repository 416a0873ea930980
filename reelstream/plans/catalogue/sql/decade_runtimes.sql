FROM movies_metadata
SELECT (year(release_date) // 10 * 10) || 's' AS decade,
       count(*) AS movie_count,
       round(avg(runtime::DECIMAL(18, 6))::DECIMAL(30, 12), 1)::DOUBLE AS avg_runtime_minutes,
       min(runtime) AS shortest_movie,
       max(runtime) AS longest_movie
WHERE decade IS NOT NULL AND runtime > 0
GROUP BY ALL
ORDER BY decade DESC
