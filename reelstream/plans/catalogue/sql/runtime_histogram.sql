WITH points AS (SELECT genre_name, runtime::DECIMAL(18, 6) AS runtime FROM {{genre_runtimes}}),
spans AS (
    SELECT genre_name,
           min(runtime) - if(min(runtime) = max(runtime), 0.5, 0) AS a,
           max(runtime) + if(min(runtime) = max(runtime), 0.5, 0) AS b,
           unnest(range(1, 21))::INT AS bin
    FROM points
    GROUP BY genre_name
)
SELECT genre_name, bin,
       a + (bin - 1) * (b - a) / 20 AS lo,
       a + bin * (b - a) / 20 AS hi,
       count(*) FILTER (
           20 * (runtime - a) >= (bin - 1) * (b - a)
           AND (20 * (runtime - a) < bin * (b - a) OR bin = 20)
       ) AS movie_count
FROM spans JOIN points USING (genre_name)
GROUP BY ALL
