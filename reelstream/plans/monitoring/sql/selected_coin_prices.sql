FROM {{current_values}}
SELECT job, instance, labels, t, symbol, value
WHERE metric = 'external_coin_price_usd' AND regexp_full_match(symbol, 'bvq|k.q|z.*')
