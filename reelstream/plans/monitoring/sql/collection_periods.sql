WITH scrapes AS (
    FROM {{distinct_samples}}
    SELECT job, instance, ms, value,
           lag(value) OVER history = 1 AND ms - lag(ms) OVER history <= 60000 AS follows_on
    WHERE metric = 'up' AND labels = '' AND value IS NOT NULL
    WINDOW history AS (PARTITION BY job, instance ORDER BY ms)
),
numbered AS (
    SELECT *,
           count(*) FILTER (follows_on IS NOT TRUE) OVER (PARTITION BY job, instance ORDER BY ms)
               AS period
    FROM scrapes
    WHERE value = 1
)
SELECT job, instance,
       make_timestamptz(min(ms) * 1000) AS first_scrape,
       make_timestamptz(max(ms) * 1000) AS last_scrape,
       count(*) AS scrapes,
       (max(ms) - min(ms)) / 1000 / nullif(count(*) - 1, 0) AS mean_interval_s,
       max(ms) - min(ms) >= 3600000 AS is_long_enough
FROM numbered
GROUP BY job, instance, period
