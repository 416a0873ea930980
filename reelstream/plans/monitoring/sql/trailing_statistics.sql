FROM {{windowed_samples}}
SELECT * EXCLUDE (ms, value),
       count(*) AS sample_count,
       sum(value) / count(*) AS avg_value,
       coalesce(min(value) FILTER (NOT isnan(value)), 'NaN') AS min_value,
       coalesce(max(value) FILTER (NOT isnan(value)), 'NaN') AS max_value
WHERE value IS NOT NULL
GROUP BY ALL
