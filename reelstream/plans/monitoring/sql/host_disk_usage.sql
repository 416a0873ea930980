FROM {{current_values}}
SELECT instance, t,
       sum(value) FILTER (metric = 'node_filesystem_size_bytes') AS size_bytes,
       sum(value) FILTER (metric = 'node_filesystem_free_bytes') AS free_bytes,
       (size_bytes - free_bytes) / size_bytes * 100 AS used_pct
WHERE starts_with(metric, 'node_filesystem_')
GROUP BY instance, t
HAVING used_pct IS NOT NULL
