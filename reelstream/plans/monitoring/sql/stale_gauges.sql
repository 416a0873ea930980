FROM {{gauge_settings}}
SELECT feed, metric, coin, symbol, value,
       polled_at AS set_at,
       (max(epoch_ms(polled_at)) OVER (PARTITION BY feed) - epoch_ms(polled_at)) / 1000 AS age_s
QUALIFY age_s > 300 AND polled_at = max(polled_at) OVER (PARTITION BY feed, metric, coin, symbol)
