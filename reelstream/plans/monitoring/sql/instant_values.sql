FROM {{current_values}}
SELECT metric, job, instance, labels, t, value, make_timestamptz(sample_ms * 1000) AS sample_ts
