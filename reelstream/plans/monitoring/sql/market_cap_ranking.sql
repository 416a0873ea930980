FROM {{current_values}}
SELECT job, instance, labels, t,
       value AS market_cap,
       rank() OVER (PARTITION BY t ORDER BY value DESC) AS cap_rank
WHERE metric = 'external_coin_market_cap_usd' AND NOT isnan(value)
