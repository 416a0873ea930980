WITH findings (check_name, is_fine) AS (
    SELECT 'credits_without_movie', id IN (SELECT id FROM movies_metadata) FROM credits
    UNION ALL
    SELECT 'keywords_without_movie', id IN (SELECT id FROM movies_metadata) FROM keywords
    UNION ALL
    SELECT 'links_without_movie', tmdbid IN (SELECT id FROM movies_metadata) FROM links
    UNION ALL
    SELECT 'ratings_without_movie', movieid IN (SELECT id FROM movies_metadata) FROM ratings
    UNION ALL
    SELECT 'movies_without_credits', id IN (SELECT id FROM credits) FROM movies_metadata
    UNION ALL
    SELECT 'movies_without_keywords', id IN (SELECT id FROM keywords) FROM movies_metadata
    UNION ALL
    SELECT 'movies_without_ratings', id IN (SELECT movieid FROM ratings) FROM movies_metadata
    UNION ALL
    SELECT 'ratings_repeated',
           userid IS NULL OR movieid IS NULL OR row_number() OVER (PARTITION BY userid, movieid) = 1
    FROM ratings
)
SELECT check_name, count(*) AS checked, count(*) FILTER (is_fine IS NOT TRUE) AS violations
FROM findings
GROUP BY ALL
