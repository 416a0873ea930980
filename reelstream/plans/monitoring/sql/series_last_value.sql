FROM {{distinct_samples}}
SELECT metric, job, instance, labels,
       make_timestamptz(1000 * max(ms) FILTER (NOT isnan(value))) AS ts,
       arg_max(value, ms) FILTER (NOT isnan(value)) AS value,
       arg_max(value IS NULL, ms) AS ended
GROUP BY ALL
HAVING ts IS NOT NULL
