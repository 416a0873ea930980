-- Each sample once for every range in use and every 15-second step whose window holds it.
WITH ranged AS (
    SELECT *, unnest(CASE WHEN metric = 'external_coin_price_usd' THEN [300, 3600]
                          WHEN metric = 'external_coin_volume_to_market_cap_ratio' THEN [300, 600]
                          WHEN metric = 'external_coin_ath_change_percent' THEN [300, 900]
                          ELSE [60, 300] END) AS range_s
    FROM {{distinct_samples}}
),
stepped AS (
    SELECT *, unnest(range(ceil(ms / 15000)::BIGINT * 15000, ms + range_s * 1000, 15000)) AS t_ms
    FROM ranged
)
SELECT *, to_timestamp(t_ms / 1000) AS t FROM stepped
