FROM {{trailing_statistics}}
SELECT metric, job, instance, labels, t, sample_count, avg_value, min_value, max_value
WHERE range_s = 300
