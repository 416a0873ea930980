FROM (SELECT DISTINCT * EXCLUDE (genre_position) FROM {{genre_entries}})
JOIN {{cast_sizes}} USING (id)
SELECT id, genre_name,
       year(release_date)::INT AS release_year,
       title, budget, revenue, vote_average, vote_count, popularity, runtime, cast_size,
       log10(budget) AS log_budget,
       log10(revenue) AS log_revenue,
       50 * sqrt(vote_count / max(vote_count) OVER ()) AS bubble_size,
       sign(revenue - budget)::INT AS side,
       format('{:,}', budget) AS budget_label,
       format('{:,}', revenue) AS revenue_label
WHERE release_year BETWEEN 1995 AND 2020 AND budget > 1000000 AND revenue > 1000000
  AND vote_count >= 100
  AND genre_name IN (
      'Action', 'Drama', 'Comedy', 'Thriller', 'Romance', 'Adventure', 'Animation', 'Horror'
  )
