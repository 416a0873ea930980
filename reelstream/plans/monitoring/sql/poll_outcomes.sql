-- Each poll once, with whether it worked and the items of its body.
FROM (SELECT DISTINCT feed, polled_at, status, duration_s, body FROM market_polls)
SELECT feed, polled_at, duration_s,
       coalesce(status < 400 AND json_valid(body), false)::INT AS up,
       json_extract(if(up = 1, body, '[]'), '$[*]') AS items
