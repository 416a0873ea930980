WITH rates AS (FROM {{trailing_rates}} WHERE range_s = 300 AND contains(metric, '_blks_'))
SELECT job, instance, labels, t, 100 * hits.value / (hits.value + misses.value) AS hit_pct
FROM rates hits JOIN rates misses USING (job, instance, labels, t)
WHERE hits.metric = 'pg_stat_database_blks_hit' AND misses.metric = 'pg_stat_database_blks_read'
  AND hits.datname = 'Data'
