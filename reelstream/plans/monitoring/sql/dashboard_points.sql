WITH points AS (
    SELECT 'market' AS dashboard, *, 24 AS hours FROM {{market_dashboard}}
    UNION ALL BY NAME
    SELECT 'host' AS dashboard, '' AS symbol, 12 AS hours, * FROM {{host_dashboard}}
    UNION ALL BY NAME
    SELECT 'database' AS dashboard, '' AS symbol, 6 AS hours, * FROM {{database_dashboard}}
)
SELECT * EXCLUDE (hours) FROM points
WHERE (SELECT epoch_ms(max(ts)) FROM metric_samples) - epoch_ms(t) BETWEEN 0 AND hours * 3600000
