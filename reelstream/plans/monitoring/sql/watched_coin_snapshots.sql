SELECT * EXCLUDE (id) FROM {{coin_quotes}} WHERE id IN (SELECT coin_id FROM coin_watchlist)
