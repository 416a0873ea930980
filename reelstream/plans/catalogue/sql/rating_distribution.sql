FROM (SELECT rating, count(*) AS rating_count, sum(count(*)) OVER () AS n FROM ratings GROUP BY 1)
SELECT rating, rating_count, ((20000 * rating_count + n) // (2 * n)) / 100 AS percentage
WHERE rating IS NOT NULL
ORDER BY rating DESC
