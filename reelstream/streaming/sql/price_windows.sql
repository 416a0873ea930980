FROM {{trailing_statistics}}
SELECT job, instance, labels, range_s, t, sample_count, avg_value, min_value, max_value
WHERE metric = 'external_coin_price_usd'
