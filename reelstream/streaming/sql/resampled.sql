FROM {{distinct_samples}}
SELECT metric, job, instance, labels,
       to_timestamp(ceil(ms / 15000) * 15) AS t,
       make_timestamptz(max(ms) * 1000) AS sample_ts,
       arg_max_null(value, ms) AS value
GROUP BY ALL
