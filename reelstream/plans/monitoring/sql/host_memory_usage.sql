WITH memory AS (FROM {{current_values}} WHERE starts_with(metric, 'node_memory_'))
SELECT resource, job, instance, labels, t, (1 - free.value / total.value) * 100 AS used_pct
FROM memory free
JOIN memory total USING (job, instance, labels, t)
JOIN (
    VALUES ('memory', 'node_memory_MemAvailable_bytes', 'node_memory_MemTotal_bytes'),
           ('swap', 'node_memory_SwapFree_bytes', 'node_memory_SwapTotal_bytes')
) pairs (resource, free_metric, total_metric)
  ON free.metric = free_metric AND total.metric = total_metric
