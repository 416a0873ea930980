FROM movies_metadata
SELECT id, title, release_date, popularity, vote_average
WHERE release_date > DATE '2010-01-01'
ORDER BY popularity DESC NULLS FIRST, id
