FROM {{distinct_samples}}
SELECT epoch_ms(ms)::DATE AS day, job, metric,
       count(*) AS sample_count,
       count(DISTINCT (instance, labels)) AS series_count,
       make_timestamptz(min(ms) * 1000) AS first_ts,
       make_timestamptz(max(ms) * 1000) AS last_ts
WHERE ms > (SELECT epoch_ms(max(ts)) FROM metric_samples) - 15 * 86400000
GROUP BY ALL
