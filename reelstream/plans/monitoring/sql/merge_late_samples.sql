WITH everything AS (FROM metric_samples),
merged AS {{window_stats}},
punctual AS (
    WITH metric_samples AS (FROM everything WHERE epoch_ms(received_at) - epoch_ms(ts) <= 600000)
    FROM {{window_stats}}
)
SELECT metric, job, instance, labels, t,
       if(punctual.sample_count IS NULL, 'insert', 'update') AS action,
       coalesce(punctual.sample_count, 0) AS old_count,
       merged.sample_count,
       merged.avg_value
FROM merged LEFT JOIN punctual USING (metric, job, instance, labels, t)
WHERE merged.sample_count > old_count
