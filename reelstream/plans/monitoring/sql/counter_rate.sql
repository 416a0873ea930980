FROM {{trailing_rates}}
SELECT metric, job, instance, labels, range_s, t, value AS rate
WHERE ends_with(metric, '_total')
   OR starts_with(metric, 'pg_stat_database_') AND metric <> 'pg_stat_database_numbackends'
