WITH wide AS (
    FROM {{coin_quotes}}
    SELECT feed, polled_at, coin, symbol, position,
           current_price AS price_usd,
           market_cap AS market_cap_usd,
           market_cap_rank,
           total_volume AS total_volume_usd,
           high_24h AS high_24h_usd,
           low_24h AS low_24h_usd,
           circulating_supply,
           total_supply,
           ath AS ath_usd,
           ath_change_percentage AS ath_change_percent,
           price_change_percentage_24h AS price_change_24h_percent,
           last_updated::DOUBLE AS last_updated_timestamp,
           if(price_change_percentage_7d_in_currency <> 0,
              price_change_percentage_7d_in_currency,
              price_change_percentage_7d) AS price_change_7d_percent,
           current_price / nullif(market_cap, 0) AS price_to_market_cap_ratio,
           total_volume / nullif(market_cap, 0) AS volume_to_market_cap_ratio
),
narrow AS (UNPIVOT wide ON COLUMNS(* EXCLUDE (feed, polled_at, coin, symbol, position)))
SELECT feed, polled_at, 'external_coin_' || name AS metric, coin, symbol,
       arg_max(value, position) AS value
FROM narrow
GROUP BY ALL
