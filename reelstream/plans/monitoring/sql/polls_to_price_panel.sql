SELECT feed, coin, symbol,
       to_timestamp(ms / 1000) AS t,
       value AS price,
       avg(value) OVER recent AS avg_price_5m,
       count(*) OVER recent AS scrape_count
FROM {{scraped_gauges}}
WHERE metric = 'external_coin_price_usd'
WINDOW recent AS (PARTITION BY feed, coin, symbol ORDER BY ms RANGE 299999 PRECEDING)
