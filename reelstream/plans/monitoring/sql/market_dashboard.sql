WITH latest AS (
    SELECT *, substr(metric, 15) AS gauge
    FROM {{current_values}}
    WHERE starts_with(metric, 'external_coin_')
),
windows AS (
    SELECT *, substr(metric, 15) AS gauge
    FROM {{trailing_statistics}}
    WHERE starts_with(metric, 'external_coin_')
),
points (panel, symbol, job, instance, labels, t, value) AS (
    SELECT 'price', symbol, job, instance, labels, t, value FROM latest WHERE gauge = 'price_usd'
    UNION ALL
    SELECT panel, symbol, job, instance, labels, t,
           CASE panel WHEN 'min_price_1h' THEN min_value WHEN 'max_price_1h' THEN max_value
                      ELSE avg_value END
    FROM windows JOIN (
        VALUES ('avg_price_5m', 'price_usd', 300),
               ('min_price_1h', 'price_usd', 3600),
               ('max_price_1h', 'price_usd', 3600),
               ('change_24h', 'price_change_24h_percent', 300),
               ('volume_to_cap', 'volume_to_market_cap_ratio', 600),
               ('ath_change', 'ath_change_percent', 900)
    ) panels (panel, gauge, range_s) USING (gauge, range_s)
    UNION ALL
    SELECT 'volume_rate', symbol, job, instance, labels, t, value FROM {{trailing_rates}}
    WHERE metric = 'external_coin_total_volume_usd' AND range_s = 300
    UNION ALL
    SELECT panel, symbol, '', '', '', t,
           CASE panel WHEN 'total_market_cap' THEN sum(value) WHEN 'cap_rank' THEN min(value)
                      ELSE avg(value) END
    FROM latest JOIN (
        VALUES ('ath_price', 'ath_usd'),
               ('circulating_supply', 'circulating_supply'),
               ('change_7d', 'price_change_7d_percent'),
               ('total_market_cap', 'market_cap_usd'),
               ('cap_rank', 'market_cap_rank')
    ) panels (panel, gauge) USING (gauge)
    GROUP BY panel, symbol, t
)
FROM points
