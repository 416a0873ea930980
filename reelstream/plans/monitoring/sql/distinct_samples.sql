-- Each sample once, with its labels as sorted text and the labels that queries look at.
FROM (SELECT * EXCLUDE (labels), labels::JSON::MAP(VARCHAR, VARCHAR) AS own FROM metric_samples)
SELECT DISTINCT metric, job, instance,
       coalesce(array_to_string(
           list_transform(list_sort(map_keys(own)), lambda name: name || '=' || own[name]), ','
       ), '') AS labels,
       coalesce(own['symbol'], '') AS symbol,
       coalesce(own['mode'], '') AS mode,
       coalesce(own['cpu'], '') AS cpu,
       coalesce(own['datname'], '') AS datname,
       epoch_ms(ts) AS ms,
       value
