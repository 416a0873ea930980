WITH metric_samples AS MATERIALIZED (
    SELECT metric, 'custom_exporter' AS job, feed AS instance,
           json_merge_patch(
               '{}', json_object('coin', nullif(coin, ''), 'symbol', nullif(symbol, ''))
           ) AS labels,
           to_timestamp(ms / 1000) AS ts,
           value
    FROM {{scraped_gauges}}
)
FROM {{market_dashboard}}
