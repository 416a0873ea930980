WITH rates AS (FROM {{trailing_rates}} WHERE range_s = 300 AND contains(metric, '_xact_'))
SELECT job, instance, labels, t,
       commits.value AS commits_per_s,
       rollbacks.value AS rollbacks_per_s,
       commits.value + rollbacks.value AS transactions_per_s
FROM rates commits JOIN rates rollbacks USING (job, instance, labels, t)
WHERE commits.metric = 'pg_stat_database_xact_commit'
  AND rollbacks.metric = 'pg_stat_database_xact_rollback'
