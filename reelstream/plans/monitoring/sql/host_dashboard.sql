WITH latest AS (FROM {{current_values}} WHERE starts_with(metric, 'node_')),
points (panel, job, instance, labels, t, value) AS (
    SELECT if(metric = 'node_load1', 'load_1m', 'running_processes'),
           job, instance, labels, t, value
    FROM latest WHERE metric IN ('node_load1', 'node_procs_running')
    UNION ALL
    SELECT 'uptime_hours', job, instance, labels, t, (clock.value - boot.value) / 3600
    FROM latest clock JOIN latest boot USING (job, instance, labels, t)
    WHERE clock.metric = 'node_time_seconds' AND boot.metric = 'node_boot_time_seconds'
    UNION ALL
    SELECT resource || '_used_pct', job, instance, labels, t, used_pct FROM {{host_memory_usage}}
    UNION ALL
    SELECT panel, job, instance, labels, t, value / 1048576
    FROM {{trailing_rates}} JOIN (
        VALUES ('net_transmit_mb_s', 'node_network_transmit_bytes_total'),
               ('net_receive_mb_s', 'node_network_receive_bytes_total'),
               ('disk_read_mb_s', 'node_disk_read_bytes_total'),
               ('disk_write_mb_s', 'node_disk_written_bytes_total')
    ) panels (panel, metric) USING (metric)
    WHERE range_s = 60
    UNION ALL
    SELECT 'disk_used_pct', '', instance, '', t, used_pct FROM {{host_disk_usage}}
    UNION ALL
    SELECT 'cpu_used_pct', '', instance, '', t, used_pct FROM {{host_cpu_usage}}
    UNION ALL
    SELECT 'cpu_core_used_pct', '', instance, if(cpu = '', '', 'cpu=' || cpu), t, used_pct
    FROM {{host_cpu_core_usage}}
)
FROM points
