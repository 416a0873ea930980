WITH pooled AS (
    SELECT 1 AS source, metric, job, instance, labels::JSON::MAP(VARCHAR, VARCHAR) AS own, ts, value
    FROM metric_samples
    UNION ALL
    SELECT 2, metric, 'custom_exporter', feed,
           MAP {'coin': coin, 'symbol': symbol,
                'endpoint': if(metric = 'custom_exporter_request_duration_seconds', 'markets', '')},
           polled_at, value
    FROM {{exporter_gauges}}
)
SELECT metric, job, instance,
       to_json(map_from_entries(list_sort(list_transform(
           list_filter(map_keys(own), lambda name: own[name] <> ''),
           lambda name: {
               'key': if(name IN ('job', 'instance'),
                         list_filter(
                             list_transform(range(1, 9), lambda n: repeat('exported_', n) || name),
                             lambda option: NOT map_contains(own, option))[1],
                         name),
               'value': own[name]
           }
       ))))::VARCHAR AS labels,
       ts,
       arg_min_null(value, source) AS value
FROM pooled
GROUP BY ALL
