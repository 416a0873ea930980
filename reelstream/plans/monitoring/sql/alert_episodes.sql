WITH numbered AS (
    FROM {{firing_steps}}
    SELECT *, epoch_ms(t)
        - 15000 * row_number() OVER (PARTITION BY rule, job, instance, labels ORDER BY t) AS run
)
SELECT rule, job, instance, labels,
       min(t) AS first_t,
       max(t) AS last_t,
       count(*) AS step_count,
       min(value) AS min_value,
       max(value) AS max_value
FROM numbered
GROUP BY rule, job, instance, labels, run
