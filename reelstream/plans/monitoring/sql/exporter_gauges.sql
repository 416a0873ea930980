WITH settings AS {{gauge_settings}},
wanted AS (
    FROM (SELECT DISTINCT feed, polled_at FROM market_polls)
    JOIN (SELECT DISTINCT feed, metric, coin, symbol FROM settings) USING (feed)
)
SELECT wanted.*, value FROM wanted ASOF JOIN settings USING (feed, metric, coin, symbol, polled_at)
