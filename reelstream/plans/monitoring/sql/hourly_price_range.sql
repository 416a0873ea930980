FROM {{trailing_statistics}}
SELECT job, instance, labels, t, min_value AS min_price, max_value AS max_price
WHERE metric = 'external_coin_price_usd' AND range_s = 3600
