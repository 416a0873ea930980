WITH scrapes AS (
    FROM {{distinct_samples}}
    SELECT job, instance, ms,
           value = 1 AS worked,
           count(*) FILTER (value = 1) OVER (PARTITION BY job, instance ORDER BY ms) AS successes
    WHERE metric = 'up' AND labels = '' AND value IS NOT NULL
),
measured AS (
    SELECT *, count(*) FILTER (NOT worked) OVER (PARTITION BY job, instance, successes) AS outage
    FROM scrapes
)
SELECT job, instance,
       count(*) AS scrapes,
       count(*) FILTER (NOT worked) AS failed,
       100 * count(*) FILTER (worked) / count(*) AS availability_pct,
       count(DISTINCT successes) FILTER (NOT worked) AS outages,
       max(outage) AS longest_outage,
       make_timestamptz(max(ms) * 1000) AS last_scrape,
       if(arg_max(worked, ms), 'UP', 'DOWN') AS state
FROM measured
GROUP BY ALL
