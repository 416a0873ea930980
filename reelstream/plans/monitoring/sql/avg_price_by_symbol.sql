FROM {{trailing_statistics}}
SELECT symbol, t, avg(avg_value) AS value, count(*) AS series_count
WHERE metric = 'external_coin_price_usd' AND range_s = 300
GROUP BY ALL
