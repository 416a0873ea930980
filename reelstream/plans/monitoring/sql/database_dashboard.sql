WITH latest AS (FROM {{current_values}} WHERE starts_with(metric, 'pg_')),
points (panel, job, instance, labels, t, value) AS (
    SELECT panel, job, instance, labels, t, value / unit
    FROM latest JOIN (
        VALUES ('shared_buffers_gb', 'pg_settings_shared_buffers_bytes', 2 ** 30),
               ('autovacuum_enabled', 'pg_settings_autovacuum', 1),
               ('connections', 'pg_stat_database_numbackends', 1)
    ) panels (panel, metric, unit) USING (metric)
    WHERE panel <> 'connections' OR datname = 'Data'
    UNION ALL
    SELECT 'transactions_per_s', job, instance, labels, t, transactions_per_s
    FROM {{database_transaction_rate}}
    UNION ALL
    SELECT if(ends_with(metric, 'read'), 'blocks_read_per_s', 'rows_inserted_per_s'),
           job, instance, labels, t, value
    FROM {{trailing_rates}}
    WHERE metric IN ('pg_stat_database_tup_inserted', 'pg_stat_database_blks_read')
      AND range_s = 300 AND datname = 'Data'
    UNION ALL
    SELECT 'cache_hit_pct', job, instance, labels, t, hit_pct FROM {{database_cache_hit_ratio}}
    UNION ALL
    SELECT panel, '', instance, '', t,
           CASE panel WHEN 'max_connections' THEN sum(value)
                      WHEN 'database_size_gb' THEN sum(value) / 2 ** 30
                      ELSE count(*) END
    FROM latest JOIN (
        VALUES ('lock_series', 'pg_locks_count'),
               ('table_count', 'pg_stat_user_tables_n_live_tup'),
               ('max_connections', 'pg_settings_max_connections'),
               ('database_size_gb', 'pg_database_size_bytes')
    ) panels (panel, metric) USING (metric)
    WHERE panel <> 'table_count' OR datname = 'Data'
    GROUP BY panel, instance, t
)
FROM points
