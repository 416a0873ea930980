-- The everyday questions about the catalogue, in Spark SQL.
-- Each returns the same rows as the Python function of the same name.
-- Means are taken over decimals, so that halves round the same way in every run. Ratings are
-- unchecked input, so a group with one too large for that is averaged in floating point.

-- name: movie_preview
TABLE movies_metadata ORDER BY id LIMIT 10;

-- name: recent_popular_movies
FROM movies_metadata
|> WHERE release_date > DATE '2010-01-01'
|> SELECT id, title, release_date, popularity, vote_average
|> ORDER BY popularity DESC NULLS FIRST, id;

-- name: yearly_movie_stats
FROM movies_metadata
|> WHERE release_date IS NOT NULL
|> AGGREGATE count(*) AS movie_count,
             double(round(avg(vote_average::decimal(30, 9)), 2)) AS avg_rating,
             min(budget) AS min_budget,
             max(revenue) AS max_revenue
   GROUP BY year(release_date) AS release_year
|> ORDER BY release_year DESC;

-- name: user_rated_movies
-- Ratings are reduced per movie before the join, so a hot movie is never shuffled whole.
FROM ratings
|> AGGREGATE if(max(abs(rating)) < 1e15,
                double(round(try_avg(try_cast(rating AS decimal(30, 9))), 2)),
                round(avg(rating), 2)) AS avg_user_rating,
             count(rating) AS rating_count
   GROUP BY movieid AS id
|> WHERE rating_count >= 100
|> JOIN movies_metadata USING (id)
|> SELECT id, title, release_date, avg_user_rating, rating_count
|> ORDER BY avg_user_rating DESC, id;

-- name: top_grossing_movies
FROM movies_metadata
|> WHERE budget > 0 AND revenue > 0
|> SELECT id, title, release_date, budget, revenue, revenue - budget AS profit
|> ORDER BY revenue DESC, id
|> LIMIT 10;

-- name: top_roi_movies
FROM movies_metadata
|> WHERE budget > 1000000 AND revenue > budget
|> EXTEND try_divide(100 * revenue::decimal(19, 0), budget) AS exact_percentage
|> ORDER BY exact_percentage DESC, id
|> LIMIT 15
|> SELECT id, title, budget, revenue, double(round(exact_percentage, 2)) AS roi_percentage;

-- name: genre_ratings
FROM movies_metadata
|> WHERE vote_count >= 50
|> SELECT explode(genres.name) AS genre_name, vote_average::decimal(30, 9) AS score
|> AGGREGATE count(*) AS movie_count, double(round(avg(score), 2)) AS avg_rating
   GROUP BY genre_name
|> WHERE movie_count >= 20
|> ORDER BY avg_rating DESC NULLS FIRST, genre_name NULLS LAST;

-- name: most_active_users
FROM ratings
|> AGGREGATE count(*) AS ratings_given,
             if(max(abs(rating)) < 1e15,
                double(round(try_avg(try_cast(rating AS decimal(30, 9))), 2)),
                round(avg(rating), 2)) AS avg_rating_given,
             min(rating) AS min_rating,
             max(rating) AS max_rating
   GROUP BY userid
|> ORDER BY ratings_given DESC, userid NULLS LAST
|> LIMIT 20;

-- name: monthly_releases
FROM movies_metadata
|> WHERE release_date IS NOT NULL
|> AGGREGATE count(*) AS movies_released,
             double(round(avg(vote_average::decimal(30, 9)), 2)) AS avg_rating
   GROUP BY month(release_date) AS release_month
|> SELECT release_month,
          rpad(date_format(make_date(2000, release_month, 1), 'MMMM'), 9) AS month_name,
          movies_released,
          avg_rating
|> ORDER BY release_month;

-- name: company_revenue
FROM movies_metadata
|> WHERE revenue > 0
|> SELECT explode(production_companies.name) AS company_name, revenue, vote_average
|> AGGREGATE count(*) AS movie_count,
             bigint(round(avg(revenue::decimal(30, 9)))) AS avg_revenue,
             double(round(avg(vote_average::decimal(30, 9)), 2)) AS avg_rating,
             sum(revenue) AS total_revenue
   GROUP BY company_name
|> WHERE movie_count >= 5
|> ORDER BY total_revenue DESC, company_name NULLS LAST
|> LIMIT 15;

-- name: decade_runtimes
FROM movies_metadata
|> WHERE release_date IS NOT NULL AND runtime > 0
|> AGGREGATE count(*) AS movie_count,
             double(round(avg(runtime::decimal(30, 9)), 1)) AS avg_runtime_minutes,
             min(runtime) AS shortest_movie,
             max(runtime) AS longest_movie
   GROUP BY string(year(release_date) DIV 10 * 10) || 's' AS decade
|> ORDER BY decade DESC;

-- name: rating_distribution
-- Rows without a rating count in the total, so the percentages need not add up to 100.
FROM ratings
|> WHERE rating IS NOT NULL
|> AGGREGATE count(*) AS rating_count GROUP BY rating
|> EXTEND (SELECT count(*) FROM ratings) AS all_rows
|> SELECT rating,
          rating_count,
          double(round(100 * rating_count::decimal(19, 0) / all_rows, 2)) AS percentage
|> ORDER BY rating DESC;

-- name: rating_discrepancy
FROM ratings
|> AGGREGATE if(max(abs(rating)) < 1e15, try_avg(try_cast(rating AS decimal(30, 9))), NULL) AS mean,
             avg(rating) AS rough_mean,
             count(rating) AS user_rating_count
   GROUP BY movieid AS id
|> JOIN movies_metadata USING (id)
|> WHERE user_rating_count >= 50 AND vote_count >= 100 AND vote_average IS NOT NULL
|> SELECT id,
          title,
          vote_average AS imdb_rating,
          coalesce(double(round(mean, 2)), round(rough_mean, 2)) AS user_rating,
          user_rating_count,
          coalesce(double(round(abs(vote_average::decimal(30, 9) - mean), 2)),
                   round(abs(vote_average - rough_mean), 2)) AS rating_difference
|> ORDER BY rating_difference DESC, id
|> LIMIT 20;

-- name: language_success
FROM movies_metadata
|> WHERE original_language IS NOT NULL AND revenue > 0
|> AGGREGATE count(*) AS movie_count,
             double(round(avg(vote_average::decimal(30, 9)), 2)) AS avg_rating,
             bigint(round(avg(revenue::decimal(30, 9)))) AS avg_revenue,
             sum(revenue) AS total_revenue
   GROUP BY original_language
|> WHERE movie_count >= 10
|> ORDER BY total_revenue DESC, original_language
|> LIMIT 15;

-- name: top_keywords
-- A variant can't hold an object that repeats a key, so such text is read with from_json.
FROM keywords
|> LEFT SEMI JOIN movies_metadata USING (id)
|> SELECT inline(coalesce(
              try_variant_get(try_parse_json(keywords), '$', 'array<struct<name:variant>>'),
              if(keywords RLIKE '^\\s*\\[',
                 from_json(keywords, 'array<struct<name:variant>>'),
                 NULL)
          ))
|> AGGREGATE count(*) AS frequency GROUP BY string(name) AS keyword_name
|> ORDER BY frequency DESC, keyword_name NULLS LAST
|> LIMIT 20;

-- name: collection_stats
FROM movies_metadata
|> WHERE belongs_to_collection IS NOT NULL
|> AGGREGATE count(*) AS movies_in_collection,
             double(round(avg(vote_average::decimal(30, 9)), 2)) AS avg_collection_rating,
             sum(revenue) AS total_collection_revenue
   GROUP BY belongs_to_collection.name AS collection_name
|> WHERE movies_in_collection >= 2
|> ORDER BY total_collection_revenue DESC NULLS FIRST, collection_name NULLS LAST;
