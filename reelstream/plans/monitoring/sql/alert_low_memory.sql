FROM {{current_values}}
SELECT 'low_memory' AS rule, job, instance, labels, t, value
WHERE metric = 'node_memory_MemAvailable_bytes' AND value < 104857600
