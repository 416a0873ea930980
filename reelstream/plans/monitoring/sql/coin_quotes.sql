-- Every item of every working poll, typed.
WITH items AS (
    FROM {{poll_outcomes}}
    SELECT feed, polled_at, generate_subscripts(items, 1)::INT AS position, unnest(items) AS item
),
texts AS (
    SELECT * EXCLUDE (item), item->>'id' AS id, item->>'symbol' AS symbol,
           item->>'last_updated' AS updated,
           unnest(json_transform(item, '{
               "current_price": "VARCHAR", "market_cap": "VARCHAR", "market_cap_rank": "VARCHAR",
               "total_volume": "VARCHAR", "high_24h": "VARCHAR", "low_24h": "VARCHAR",
               "circulating_supply": "VARCHAR", "total_supply": "VARCHAR", "ath": "VARCHAR",
               "ath_change_percentage": "VARCHAR", "price_change_percentage_24h": "VARCHAR",
               "price_change_percentage_7d_in_currency": "VARCHAR",
               "price_change_percentage_7d": "VARCHAR"
           }'))
    FROM items
)
SELECT feed, polled_at, position, id, coalesce(id, '') AS coin, coalesce(symbol, '') AS symbol,
       try_cast(COLUMNS(* EXCLUDE (feed, polled_at, position, id, symbol, updated)) AS DOUBLE),
       epoch_ms(try_cast(updated AS TIMESTAMPTZ)) // 1000 AS last_updated
FROM texts
