WITH sheets AS (
    SELECT 'HighBudgetGenres' AS sheet, movie_count FROM {{high_budget_genres}}
    UNION ALL BY NAME
    SELECT 'CompanyRatings' AS sheet, movie_count, avg_rating, avg_revenue FROM {{company_ratings}}
    UNION ALL BY NAME
    SELECT 'TopActorsHighRated' AS sheet, high_rated_movies, avg_movie_rating FROM {{top_actors}}
    UNION ALL BY NAME
    SELECT 'BudgetRevenueTrends' AS sheet, * EXCLUDE (budget_label, revenue_label)
    FROM {{budget_revenue_trend}}
    UNION ALL BY NAME
    SELECT 'RuntimeDistribution' AS sheet, runtime, vote_average FROM {{genre_runtimes}}
    UNION ALL BY NAME
    SELECT 'BudgetVsRevenue' AS sheet, budget, revenue, vote_average, cast_size
    FROM {{budget_vs_revenue}}
),
numbers AS (SELECT sheet, COLUMNS(* EXCLUDE (sheet))::DOUBLE FROM sheets),
cells AS (UNPIVOT numbers ON COLUMNS(* EXCLUDE (sheet)) INTO NAME column_name VALUE value),
scales AS (
    SELECT sheet, column_name, min(value) AS low, median(value) AS middle, max(value) AS high
    FROM cells
    GROUP BY ALL
)
SELECT sheet, column_name, value,
       count(*) AS cells,
       CASE WHEN value = middle THEN 0.5
            WHEN value < middle THEN 0.5 * (value - low) / (middle - low)
            ELSE 0.5 + 0.5 * (value - middle) / (high - middle) END AS scale_position,
       value = low AS is_min,
       value = high AS is_max
FROM cells JOIN scales USING (sheet, column_name)
GROUP BY ALL
