-- One row per entry of a movie's company list.
FROM movies_metadata
SELECT *, unnest(production_companies).name AS company_name
