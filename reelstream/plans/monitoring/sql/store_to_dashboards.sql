WITH stored AS MATERIALIZED (FROM {{pooled_samples}})
FROM (
    WITH metric_samples AS (FROM stored)
    FROM {{dashboard_points}}
    UNION ALL
    SELECT 'alerts', rule, '', job, instance, labels, t, value FROM {{firing_steps}}
)
