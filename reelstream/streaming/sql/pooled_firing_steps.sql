WITH stored AS MATERIALIZED (FROM {{pooled_samples}})
FROM (WITH metric_samples AS (FROM stored) FROM {{firing_steps}})
