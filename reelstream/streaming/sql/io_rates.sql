SELECT metric, job, instance, labels, t, value / 1048576 AS mb_per_s
FROM {{trailing_rates every 10000}}
WHERE range_s = 60
  AND metric IN ('node_network_transmit_bytes_total', 'node_network_receive_bytes_total',
                 'node_disk_read_bytes_total', 'node_disk_written_bytes_total')
