-- The coin gauges that each 15-second scrape of a feed sees.
WITH settings AS (SELECT *, epoch_ms(polled_at) AS ms FROM {{coin_gauges}}),
scrapes AS (
    SELECT DISTINCT feed, unnest(range(ceil(p / 15000)::BIGINT * 15000, p + 300000, 15000)) AS ms
    FROM (SELECT feed, epoch_ms(polled_at) AS p FROM market_polls)
),
wanted AS (
    FROM scrapes JOIN (SELECT DISTINCT feed, metric, coin, symbol FROM settings) USING (feed)
)
SELECT wanted.*, value FROM wanted ASOF JOIN settings USING (feed, metric, coin, symbol, ms)
