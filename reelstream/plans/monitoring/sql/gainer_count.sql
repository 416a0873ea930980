FROM {{current_values}}
SELECT t, count(*) AS gainers
WHERE metric = 'external_coin_price_change_24h_percent' AND value > 5 AND NOT isnan(value)
GROUP BY t
