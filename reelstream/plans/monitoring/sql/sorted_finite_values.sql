FROM {{distinct_samples}}
SELECT metric, list(value ORDER BY value) AS sorted_values
WHERE isfinite(value)
GROUP BY metric
