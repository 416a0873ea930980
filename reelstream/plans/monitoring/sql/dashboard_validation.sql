WITH dashboards (variable, dashboard, panels) AS (
    VALUES ('symbol', 'market',
            ['price', 'avg_price_5m', 'min_price_1h', 'max_price_1h', 'change_24h', 'volume_to_cap',
             'ath_change', 'volume_rate', 'ath_price', 'circulating_supply', 'change_7d',
             'total_market_cap', 'cap_rank']),
           ('host', 'host',
            ['running_processes', 'load_1m', 'uptime_hours', 'swap_used_pct', 'memory_used_pct',
             'net_transmit_mb_s', 'net_receive_mb_s', 'disk_read_mb_s', 'disk_write_mb_s',
             'disk_used_pct', 'cpu_used_pct', 'cpu_core_used_pct']),
           ('database', 'database',
            ['shared_buffers_gb', 'autovacuum_enabled', 'connections', 'transactions_per_s',
             'rows_inserted_per_s', 'blocks_read_per_s', 'cache_hit_pct', 'lock_series',
             'table_count', 'max_connections', 'database_size_gb'])
),
expected AS (
    SELECT variable, choice, dashboard, unnest(panels) AS panel
    FROM {{dashboard_variables}} JOIN dashboards USING (variable)
),
points AS (
    SELECT *, if(dashboard = 'market', symbol, instance) AS choice FROM {{dashboard_points}}
)
SELECT variable, choice, panel,
       CASE WHEN count(t) = 0 THEN 'no_data' WHEN bool_and(isnan(value)) THEN 'only_nan'
            ELSE 'ok' END AS status,
       count(DISTINCT t) FILTER (NOT isnan(value)) AS shown_steps,
       max(t) FILTER (NOT isnan(value)) AS last_t
FROM expected LEFT JOIN points USING (dashboard, choice, panel)
GROUP BY variable, choice, panel
