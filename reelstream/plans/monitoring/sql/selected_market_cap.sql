FROM {{current_values}}
SELECT t, sum(value) AS value, count(*) AS series_count
WHERE metric = 'external_coin_market_cap_usd' AND regexp_full_match(symbol, 'bvq|k.q|z.*')
GROUP BY t
