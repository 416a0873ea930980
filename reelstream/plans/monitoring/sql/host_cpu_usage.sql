FROM {{trailing_rates}}
SELECT instance, t, 100 - 100 * avg(value) AS used_pct
WHERE metric = 'node_cpu_seconds_total' AND mode = 'idle' AND range_s = 60
GROUP BY ALL
