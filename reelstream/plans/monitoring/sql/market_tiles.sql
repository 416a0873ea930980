WITH tiles AS (
    FROM {{market_dashboard}}
    SELECT panel, symbol, job, instance, labels, max(t) AS t, arg_max(value, t) AS value
    WHERE (SELECT epoch_ms(max(ts)) FROM metric_samples) - epoch_ms(t) BETWEEN 0 AND 24 * 3600000
      AND NOT isnan(value)
      AND panel IN ('change_24h', 'volume_to_cap', 'ath_change', 'ath_price', 'cap_rank',
                    'circulating_supply', 'min_price_1h', 'max_price_1h')
    GROUP BY ALL
)
SELECT *,
       if(panel IN ('volume_to_cap', 'cap_rank') AND round(value, 6) >= 80, 'red', 'green') AS color
FROM tiles
