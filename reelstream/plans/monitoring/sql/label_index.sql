WITH series AS (
    SELECT DISTINCT metric, job, instance,
           map_from_entries(list_sort(map_entries(labels::JSON::MAP(VARCHAR, VARCHAR)))) AS own
    FROM metric_samples
),
pairs (label_name, label_value) AS (
    SELECT unnest(['__name__', 'job', 'instance']), unnest([metric, job, instance]) FROM series
    UNION ALL
    SELECT if(name IN ('__name__', 'job', 'instance'),
              list_filter(list_transform(range(1, 9), lambda n: repeat('exported_', n) || name),
                          lambda option: NOT map_contains(own, option))[1],
              name),
           own[name]
    FROM (SELECT own, unnest(map_keys(own)) AS name FROM series)
)
SELECT *, count(*) AS series_count FROM pairs GROUP BY ALL
