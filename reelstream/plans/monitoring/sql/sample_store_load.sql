WITH pooled AS (
    SELECT 1 AS source, metric, job, instance, labels::JSON::MAP(VARCHAR, VARCHAR) AS own, ts, value
    FROM metric_samples
    UNION ALL
    SELECT 2, metric, 'custom_exporter', feed,
           MAP {'coin': coin, 'symbol': symbol,
                'endpoint': if(metric = 'custom_exporter_request_duration_seconds', 'markets', '')},
           polled_at, value
    FROM {{exporter_gauges}}
),
stamped AS (
    SELECT *, list_sort([['job', job], ['instance', instance]] || list_transform(
        list_filter(map_keys(own), lambda name: own[name] <> ''),
        lambda name: [
            if(name IN ('job', 'instance'),
               list_filter(list_transform(range(1, 9), lambda n: repeat('exported_', n) || name),
                           lambda option: NOT map_contains(own, option))[1],
               name),
            own[name]
        ]
    )) AS pairs
    FROM pooled
)
SELECT metric,
       array_to_string(list_transform(pairs, lambda pair: pair[1] || '=' || pair[2]), ',')
           AS labels,
       ts,
       arg_min_null(value, source) AS value,
       epoch_ms(epoch_ms(ts))::DATE AS day
FROM stamped
GROUP BY ALL
