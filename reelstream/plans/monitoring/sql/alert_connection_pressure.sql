WITH shares AS (
    FROM {{current_values}}
    SELECT instance, t,
           100 * sum(value) FILTER (metric = 'pg_stat_database_numbackends')
               / sum(value) FILTER (metric = 'pg_settings_max_connections') AS value
    WHERE starts_with(metric, 'pg_')
    GROUP BY ALL
)
SELECT 'connection_pressure' AS rule, '' AS job, instance, '' AS labels, t, value
FROM shares
WHERE round(value, 6) > 90 AND NOT isnan(value)
