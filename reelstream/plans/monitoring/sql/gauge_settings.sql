-- The coin and health gauges that each poll itself sets.
FROM {{coin_gauges}}
UNION ALL
FROM (
    FROM {{poll_outcomes}}
    SELECT feed, polled_at,
           'custom_exporter_' || unnest(['up', 'coins_scraped_total', 'request_duration_seconds']),
           '' AS coin, '' AS symbol,
           unnest([up, len(items), duration_s]) AS value
)
WHERE value IS NOT NULL
