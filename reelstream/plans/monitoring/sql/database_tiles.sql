WITH tiles AS (
    FROM {{database_dashboard}}
    SELECT panel, job, instance, labels, max(t) AS t, arg_max(value, t) AS value
    WHERE (SELECT epoch_ms(max(ts)) FROM metric_samples) - epoch_ms(t) BETWEEN 0 AND 6 * 3600000
      AND NOT isnan(value)
      AND panel IN ('shared_buffers_gb', 'lock_series', 'table_count', 'autovacuum_enabled',
                    'max_connections', 'database_size_gb', 'connections')
    GROUP BY ALL
)
SELECT *, if(round(value, 6) >= 80, 'red', 'green') AS color FROM tiles
