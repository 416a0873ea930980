FROM ratings JOIN (SELECT DISTINCT id, genre_name FROM {{genre_entries}}) ON id = movieid
SELECT genre_name,
       year(make_timestamp(rated_at * 1000000))::INT AS rating_year,
       count(*) AS rating_count,
       count(DISTINCT userid) AS user_count
WHERE COLUMNS(['userid', 'rating', 'rated_at', 'genre_name']) IS NOT NULL
GROUP BY ALL
