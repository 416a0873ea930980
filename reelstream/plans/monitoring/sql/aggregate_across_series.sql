FROM {{current_values}}
SELECT metric, job, mode, t,
       count(*) AS series_count,
       sum(value) AS sum_value,
       sum(value) / count(*) AS avg_value,
       min(value) AS min_value
GROUP BY ALL
