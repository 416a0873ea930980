WITH tiles AS (
    FROM {{host_dashboard}}
    SELECT panel, job, instance, labels, max(t) AS t, arg_max(value, t) AS value
    WHERE (SELECT epoch_ms(max(ts)) FROM metric_samples) - epoch_ms(t) BETWEEN 0 AND 12 * 3600000
      AND NOT isnan(value)
      AND panel IN ('swap_used_pct', 'running_processes', 'load_1m', 'uptime_hours',
                    'memory_used_pct', 'cpu_used_pct', 'disk_used_pct')
    GROUP BY ALL
)
SELECT * EXCLUDE (v),
       CASE panel WHEN 'swap_used_pct' THEN if(v >= 50, 'dark-red', if(v >= 10, 'yellow', 'green'))
                  WHEN 'disk_used_pct' THEN if(v >= 85, 'dark-red', if(v >= 50, 'yellow', 'green'))
                  WHEN 'running_processes' THEN if(v >= 1, 'green', 'dark-red')
                  ELSE if(v >= 80, 'red', 'green') END AS color
FROM (SELECT *, round(value, 6) AS v FROM tiles)
UNION ALL
SELECT DISTINCT 'swap_used_pct', '', instance, '', NULL::TIMESTAMPTZ, 0, 'green'
FROM metric_samples
WHERE metric = 'node_cpu_seconds_total'
  AND instance NOT IN (SELECT instance FROM tiles WHERE panel = 'swap_used_pct')
