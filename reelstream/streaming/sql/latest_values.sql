FROM {{distinct_samples}}
SELECT metric, job, instance, labels,
       make_timestamptz(max(ms) * 1000) AS ts,
       arg_max_null(value, ms) AS value
GROUP BY ALL
