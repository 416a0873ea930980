WITH neighbours AS (
    FROM {{windowed_samples}}
    SELECT *, lag(value) OVER (
        PARTITION BY metric, job, instance, labels, range_s, t_ms ORDER BY ms
    ) AS previous
    WHERE value IS NOT NULL
),
summaries AS (
    SELECT * EXCLUDE (ms, value, previous),
           min(ms) AS first_ms,
           max(ms) AS last_ms,
           count(*) AS k,
           arg_min(value, ms) AS first_value,
           arg_max(value, ms) - arg_min(value, ms)
               + coalesce(sum(previous) FILTER (value < previous AND NOT isnan(previous)), 0)
               AS increase
    FROM neighbours
    GROUP BY ALL
    HAVING k >= 2
)
SELECT *,
       (last_ms - first_ms) / 1000 AS span,
       span / (k - 1) AS gap,
       (first_ms - t_ms + range_s * 1000) / 1000 AS to_start,
       (t_ms - last_ms) / 1000 AS to_end,
       least(
           if(to_start >= 1.1::DOUBLE * gap, gap / 2, to_start),
           if(increase > 0 AND first_value >= 0, span * first_value / increase, NULL)
       ) AS head,
       if(to_end >= 1.1::DOUBLE * gap, gap / 2, to_end) AS tail,
       increase * (span + head + tail) / span / range_s AS value
FROM summaries
