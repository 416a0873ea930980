-- One row per entry of a movie's genre list.
FROM movies_metadata
SELECT *, unnest(genres).name AS genre_name, generate_subscripts(genres, 1)::INT AS genre_position
