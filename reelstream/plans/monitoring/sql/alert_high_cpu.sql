FROM {{host_cpu_usage}}
SELECT 'high_cpu' AS rule, '' AS job, instance, '' AS labels, t, used_pct AS value
WHERE round(used_pct, 6) > 80 AND NOT isnan(used_pct)
