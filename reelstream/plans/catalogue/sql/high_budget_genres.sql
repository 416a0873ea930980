WITH slices AS (
    FROM {{genre_entries}} JOIN credits USING (id)
    SELECT genre_name, count(*) AS movie_count
    WHERE budget > 50000000
    GROUP BY ALL
    HAVING movie_count >= 5
    ORDER BY movie_count DESC, genre_name NULLS LAST
    LIMIT 8
)
SELECT *,
       round((100 * movie_count / sum(movie_count) OVER ())::DECIMAL(30, 10), 1)::DOUBLE
           AS share_pct,
       printf('%.1f%%', share_pct) AS share_label
FROM slices
ORDER BY movie_count DESC, genre_name NULLS LAST
