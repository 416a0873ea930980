FROM {{windowed_samples}}
SELECT * EXCLUDE (ms, value, range_s), arg_max_null(value, ms) AS value, max(ms) AS sample_ms
WHERE range_s = 300
GROUP BY ALL
HAVING arg_max_null(value, ms) IS NOT NULL
