FROM (
    SELECT *, ms - min(ms) OVER (PARTITION BY job, instance, labels) AS elapsed_ms
    FROM {{distinct_samples}}
    WHERE metric = 'node_filesystem_free_bytes' AND isfinite(value)
)
SELECT job, instance, labels,
       count(*) AS sample_count,
       make_timestamptz(max(ms) * 1000) AS last_ts,
       arg_max(value, ms) AS free_bytes,
       if(min(value) = max(value), 0, regr_slope(value, elapsed_ms / 3600000))
           AS slope_bytes_per_hour,
       if(slope_bytes_per_hour < 0, free_bytes / -slope_bytes_per_hour, NULL) AS hours_to_full
GROUP BY job, instance, labels
HAVING sample_count >= 2
