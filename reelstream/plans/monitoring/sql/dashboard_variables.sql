SELECT 'symbol' AS variable, symbol AS choice FROM {{distinct_samples}} WHERE symbol <> ''
UNION SELECT 'host', instance FROM metric_samples WHERE metric = 'node_cpu_seconds_total'
UNION SELECT 'database', instance FROM metric_samples WHERE metric = 'pg_up'
