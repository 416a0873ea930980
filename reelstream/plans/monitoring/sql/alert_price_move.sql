WITH prices AS (FROM {{current_values}} WHERE metric = 'external_coin_price_usd'),
moves AS (
    SELECT job, instance, labels, p.t, 100 * (p.value - q.value) / q.value AS value
    FROM prices p JOIN prices q USING (job, instance, labels)
    WHERE q.t_ms = p.t_ms - 3600000
)
SELECT 'price_move' AS rule, * FROM moves WHERE round(abs(value), 6) > 10 AND NOT isnan(value)
