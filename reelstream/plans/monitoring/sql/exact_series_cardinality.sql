WITH table_rows AS (SELECT job, metric, count(*) AS n FROM metric_samples GROUP BY ALL),
series AS (
    FROM {{distinct_samples}}
    SELECT job, metric, count(DISTINCT (instance, labels)) AS n
    GROUP BY ALL
)
SELECT job, metric, sum(table_rows.n)::BIGINT AS row_count, sum(series.n)::BIGINT AS series_count
FROM table_rows JOIN series USING (job, metric)
GROUP BY job, ROLLUP (metric)
